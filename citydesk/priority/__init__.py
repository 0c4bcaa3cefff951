"""Request prioritization under a fixed budget and evaluation of the resulting selection."""
