"""Find obsolete output directories. Deletion is left to the operator's retention policy."""

from __future__ import annotations

from citydesk.sources.changelog import list_covering_outputs, get_last_batch_number
from citydesk.sources.store import Store


def superseded(store: Store) -> list[str]:
    """List directories superseded by newer versions, excluding versions whose writes may still be in progress."""
    names = [name for name in store.files.names(store.root) if not name.startswith("_")]
    if last_batch := get_last_batch_number(store):
        active_outputs = list_covering_outputs(store)
        return [
            f"{store.root}/{name}"
            for name in names
            if name not in active_outputs and int(name.split("-")[1]) < last_batch
        ]
    subdirs = [
        name for name in names if not store.files.is_file(f"{store.root}/{name}")
    ]
    return [
        path
        for name in subdirs
        for path in (
            store.older_folders(name)
            if store.has(name)
            else superseded(store.child(name))
        )
    ]
