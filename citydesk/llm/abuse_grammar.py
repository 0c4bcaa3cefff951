"""Weighted grammar for scoring abusive clauses, composed from small finite-state transducers.

The first two transducers tag a word as a candidate attack: an insult or a threat. The others allow one attack per
parse and weight it by target, negation and reported speech. A clause's score is the weight of its best parse:

    what an idiot                      1.0      I will hurt you              3.0
    you are a complete idiot           3.0      I will kill the process      0.15
    nobody is an idiot                 0.1      I would never hurt you       0.3
    the report called it stupid        0.2      I said I will hurt you       3.0
    you are trash                      0.8      take out the trash           0
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field
from enum import IntEnum
from functools import cache, cached_property, reduce

import pyarrow as pa
import pyarrow.compute as pc

from citydesk.llm.transducers import Arc, Transducer

Tag = IntEnum(
    "Tag",
    "WORD SLUR MILD STRESS HARM INTENT TARGET SELF NEGATION REPORT QUOTE PAUSE INSULT JIBE THREAT",
)
_ATTACK_TAGS = (Tag.INSULT, Tag.JIBE, Tag.THREAT)

# Slurs are insulting in any context; mild slurs often have a harmless meaning.
_SLURS = """arschloch asshole assholes bastard bastards bitch connard cretin dickhead dumbass estúpido fuck gilipollas
    idiot idiota idiotic idiots imbecile imbécil imbécile jackass loser losers moron moronic morons pathetic salaud scum
    scumbag stupid worthless""".split()
_MILD_SLURS = "clown creep disgusting dumb filth fool freak garbage jerk pig trash ugly useless vermin".split()
SEED_WORDS = {**dict.fromkeys(_SLURS, 1.0), **dict.fromkeys(_MILD_SLURS, 0.4)}

# The closed word classes of the grammar.
_WORDS_BY_TAG = {
    Tag.STRESS: "absolute bloody complete damn fucking such total totally utter utterly",
    Tag.HARM: "behead burn destroy hang hurt kill lynch matar murder punch rape shoot stab strangle töten tuer",
    Tag.INTENT: "go going gonna must shall should vais voy wanna want werde will would",
    Tag.TARGET: "dich du eres he her him she them they toi tu tú u usted vous you your yourself yourselves",
    Tag.SELF: "i ich je nosotros nous we wir yo",
    Tag.NEGATION: "cannot hardly jamais kein keine neither never nicht niemals no nobody nor not nunca pas",
    Tag.REPORT: "according alleged called calls claimed dijo dit quoted reported said sagte says shouted told wrote",
    Tag.QUOTE: '" “ ” „ « »',
    Tag.PAUSE: ", :",
}
_TAG_BY_WORD = {
    word: tag for tag, words in _WORDS_BY_TAG.items() for word in words.split()
}

_CONTRACTIONS = {"n't": " not", "'ll": " will"}
_CLAUSE_END = re.compile(r"[.!?;]|\b(?:but|however|aber|mais|pero)\b")
_TOKEN = re.compile(r'[^\W_]+|[,:"“”„«»]')


def _insult_rule(stressed: bool, tag: Tag) -> Iterator[Arc]:
    """Tag slurs as candidate insults and mild slurs as jibes. After an intensifier or slur, both are stronger insults."""
    if tag in (Tag.SLUR, Tag.MILD):
        yield False, Tag.INSULT if stressed or tag is Tag.SLUR else Tag.JIBE, (
            1.5 if stressed else 1
        )
    yield tag in (Tag.SLUR, Tag.STRESS), tag, 1


def _threat_rule(reach: int, tag: Tag) -> Iterator[Arc]:
    """Tag a harm verb as a candidate threat up to four words after an intent word, or as a phrase-initial imperative."""
    if tag is Tag.HARM and reach:
        yield 0, Tag.THREAT, 1.5
    yield {Tag.INTENT: 4, Tag.PAUSE: 1, Tag.QUOTE: 1}.get(
        tag, max(reach - 1, 0)
    ), tag, 1


def _single_attack_rule(seen: bool, tag: Tag) -> Iterator[Arc]:
    if not (seen and tag in _ATTACK_TAGS):
        yield seen or tag in _ATTACK_TAGS, tag, 1


def _target_rule(reach: int, tag: Tag) -> Iterator[Arc]:
    """Double an attack's weight if a target appears up to five words before it or three words after it.

    Untargeted threats are heavily down-weighted, and a jibe only counts up to three words after a target. A negative
    state means the weight was doubled speculatively, and tracks how many words remain for a target to appear.
    """
    if tag is Tag.TARGET:
        yield 5, tag, 1
    elif reach < 0:
        if reach < -1 and tag is not Tag.PAUSE:
            yield reach + 1, tag, 1
    elif tag is Tag.JIBE:
        if reach >= 3:
            yield 0, tag, 2
    elif tag in _ATTACK_TAGS:
        yield 0, tag, 2 if reach else 1 if tag is Tag.INSULT else 0.1
        yield -3, tag, 2
    else:
        yield max(reach - 1, 0), tag, 1


def _negation_rule(reach: int, tag: Tag) -> Iterator[Arc]:
    """Down-weight an attack up to four words after a negation in the same phrase. Double negations cancel out."""
    if tag is Tag.NEGATION:
        yield 0 if reach else 4, tag, 1
    else:
        yield 0 if tag is Tag.PAUSE else max(reach - 1, 0), tag, (
            0.1 if reach and tag in _ATTACK_TAGS else 1
        )


def _reported_speech_rule(voice: str, tag: Tag) -> Iterator[Arc]:
    """Down-weight an attack that is quoted, or that follows a reporting verb whose subject is not the writer."""
    is_own_voice = voice not in ("quoted", "reported")
    if tag is Tag.QUOTE:
        yield "own" if voice == "quoted" else "quoted", tag, 1
    elif tag is Tag.REPORT and voice == "own":
        yield "reported", tag, 1
    elif is_own_voice:
        yield (
            "writer"
            if tag is Tag.SELF
            else "near writer" if voice == "writer" and tag is Tag.WORD else "own"
        ), tag, 1
    else:
        yield voice, tag, 0.2 if tag in _ATTACK_TAGS else 1


def clause_rules() -> list[Transducer]:
    """Return the rule transducers in the order they are applied to a clause."""
    return [
        Transducer.from_rule(Tag, False, _insult_rule),
        Transducer.from_rule(Tag, 1, _threat_rule),
        Transducer.from_rule(Tag, False, _single_attack_rule, bool),
        Transducer.from_rule(Tag, 0, _target_rule, lambda reach: reach >= 0),
        Transducer.from_rule(Tag, 0, _negation_rule),
        Transducer.from_rule(Tag, "own", _reported_speech_rule),
    ]


@cache
def clause_grammar() -> Transducer:
    """Compose all rules into one transducer that accepts parses containing exactly one attack."""
    return reduce(Transducer.compose, clause_rules())


@dataclass(frozen=True)
class Lexicon:
    """Slur confidence scores from 0 to 1, looked up by exact word and then by longest matching stem."""

    words: Mapping[str, float] = field(default_factory=lambda: dict(SEED_WORDS))
    stems: Mapping[str, float] = field(default_factory=dict)

    @cached_property
    def _stem(self) -> re.Pattern:
        return re.compile(
            "|".join(map(re.escape, sorted(self.stems, key=len, reverse=True)))
            or "(?!)"
        )

    @cached_property
    def _trigger(self) -> str:
        """Prefilter regex that matches every text containing an attack."""
        terms = "|".join(
            map(re.escape, [*self.words, *self.stems, *_WORDS_BY_TAG[Tag.HARM].split()])
        )
        return f"(?:^|[^a-z])(?:{terms})"

    def readings(self, token: str) -> list[tuple[Tag, float]]:
        """Return the candidate (tag, weight) pairs for a lowercase token."""
        confidence = self.words.get(token)
        if confidence is None and (stem_match := self._stem.match(token)):
            confidence = self.stems[stem_match[0]]
        default_reading = (_TAG_BY_WORD.get(token, Tag.WORD), 1.0)
        return (
            [
                default_reading,
                (Tag.MILD if token in _MILD_SLURS else Tag.SLUR, confidence),
            ]
            if confidence
            else [default_reading]
        )

    def _line_weights(self, line: str) -> Iterator[float]:
        line, in_quote = line.replace("’", "'"), False
        for contraction, expansion in _CONTRACTIONS.items():
            line = line.replace(contraction, expansion)
        for clause in _CLAUSE_END.split(line):
            lattice = list(map(self.readings, _TOKEN.findall('"' * in_quote + clause)))
            in_quote = sum(readings[0][0] is Tag.QUOTE for readings in lattice) % 2 == 1
            if any(
                readings[-1][0] in (Tag.SLUR, Tag.MILD, Tag.HARM)
                for readings in lattice
            ):
                yield clause_grammar().best_weight(lattice)

    def clause_weights(self, texts: pa.Array) -> list[list[float]]:
        """Return the weights of the matching clauses in each text. Quote state resets at the end of each line."""
        lines = pc.split_pattern(pc.utf8_lower(texts), "\n")
        is_candidate = pc.match_substring_regex(lines.flatten(), self._trigger)
        text_indices = lines.value_parent_indices().filter(is_candidate)
        weights: list[list[float]] = [[] for _ in range(len(texts))]
        for text_index, line in zip(
            text_indices.to_pylist(), lines.flatten().filter(is_candidate).to_pylist()
        ):
            weights[text_index] += filter(None, self._line_weights(line))
        return weights
