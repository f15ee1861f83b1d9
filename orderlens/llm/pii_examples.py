"""Synthetic training examples for the PII tagger, for corpora without annotations.

Pattern matches are labeled automatically. To cover what patterns cannot detect, synthetic names and numbers are
injected into real texts: once after a cue word, then repeated without one. Half of the values never get a cue and serve
as negatives, so only the skip edges can distinguish uncued positives from negatives.
"""

import random
import string
from collections.abc import Callable

from orderlens.llm.pii_features import CUES, Span
from orderlens.llm.pii_patterns import extract_digits, find_patterns, is_card

# Templates for the cue prefix of a value, by PII kind and cue role.
_CUE_TEMPLATES = {
    "name": {
        "short title": ("{}. ", "{} "),
        "title": ("{} ",),
        "greeting": ("{} ", "{}, "),
        "name": ("{}: ", "{} is "),
    },
    "phone": {
        "short phone": ("{}. ", "{}: "),
        "phone": ("{}: ", "{} ", "{} number ", "{} me at "),
    },
    "card": {"card": ("{}: ", "{} ", "{} number ", "{} number is ")},
    "id": {"id": ("{}: ", "{} ", "{} number ", "{} number is ")},
}
# Value formats, where # is a digit and ? is an uppercase letter.
_VALUE_FORMATS = {
    "phone": (
        *("###-###-####", "(###) ###-####", "###.###.####", "0### ######"),
        *("0##########", "###-####", "### ### ####"),
    ),
    "card": (
        "#### #### #### ####",
        "####-####-####-####",
        "################",
        "###############",
    ),
    "id": (
        "###-##-####",
        "?########",
        "??#######",
        "#########",
        "??####################",
    ),
    "harmless": (
        "#",
        "##",
        "###",
        "19##",
        "#.##",
        "#.#.#",
        "20##-##-##",
        "?#",
        "##%",
        "@???",
        "3##.3##.3##.3##",
    ),
    "pattern": ("+## ### #######", "+1 (###) ###-####", "+############", "1#.1##.#.##"),
}

# (prefix, text, kind), where kind is None for a negative example.
_Mention = tuple[str, str, str | None]


def make_example(text: str, rng: random.Random) -> tuple[bytes, list[Span]]:
    """Inject synthetic mentions between the words of ``text``; return the result and all its spans as byte offsets."""
    factories: list[Callable[[random.Random], list[_Mention]]] = [
        _make_name_mentions,
        _make_name_mentions,
        _make_number_mentions,
        _make_number_mentions,
        _make_patterns_and_negatives,
    ]
    segments: list[_Mention] = [("", word, None) for word in text.split(" ")]
    for factory in factories:
        for prefix, mention, kind in factory(rng):
            pos = rng.randint(0, len(segments))
            filler = rng.choice(["and ", "so. ", f"so. {_word(rng).capitalize()} "])
            segments[pos:pos] = [(filler + prefix, mention, kind), ("", "is", None)]
    buffer, spans = bytearray(), []
    for prefix, mention, kind in segments:
        buffer += prefix.encode()
        if kind:
            spans.append((len(buffer), len(buffer) + len(mention.encode()), kind))
        buffer += f"{mention} ".encode()
    return bytes(buffer), find_patterns(bytes(buffer)) + spans


def _make_name_mentions(rng: random.Random) -> list[_Mention]:
    names = [_word(rng).capitalize() for _ in range(rng.choice([1, 1, 2, 2, 3]))]
    variants = [
        names[-1],
        names[-1],
        names[-1].upper(),
        f"{names[-1]}'s",
        names[0],
        " ".join(names),
    ]
    return _make_mentions("name", " ".join(names), variants, rng)


def _make_number_mentions(rng: random.Random) -> list[_Mention]:
    kind = rng.choice(["phone", "card", "id"])
    value = _make_value(kind, rng)
    return _make_mentions(kind, value, [value, value.replace("-", "")], rng)


def _make_mentions(
    kind: str, value: str, variants: list[str], rng: random.Random
) -> list[_Mention]:
    has_cue = rng.random() < 0.5
    label = kind if has_cue else None
    n_repeats = rng.choice([0, 1, 1, 2, 4])
    first = (_make_cue_prefix(kind, rng) if has_cue else "", value, label)
    return [first, *(("", rng.choice(variants), label) for _ in range(n_repeats))]


def _make_patterns_and_negatives(rng: random.Random) -> list[_Mention]:
    """Sample pattern matches, near misses, and hard negatives that resemble PII or follow a cue."""
    card = next(
        number
        for number in iter(lambda: _make_value("card", rng), "")
        if is_card(extract_digits(number.encode()))
    )
    neighbor = _make_value(rng.choice(["card", "harmless"]), rng).replace(" ", "")
    return rng.sample(
        [
            ("", _make_value("pattern", rng), None),
            ("", card, None),
            (f"{neighbor} ", card.replace(" ", ""), "card"),
            (
                "",
                f"{_word(rng)}{rng.choice(['', 'é', '.7', '.42'])}@{_word(rng)}.example.org",
                "email",
            ),
            ("", _make_value("harmless", rng), None),
            (
                "",
                f"{neighbor} {_make_value(rng.choice(list(_VALUE_FORMATS)), rng)}",
                None,
            ),
            (
                "",
                f"{rng.choice([card, _make_value('pattern', rng)])} {_word(rng).capitalize()}",
                None,
            ),
            (
                _make_cue_prefix(rng.choice(list(_CUE_TEMPLATES)), rng),
                _make_value("harmless", rng),
                None,
            ),
            (
                _make_cue_prefix(rng.choice(["phone", "card", "id"]), rng),
                _word(rng).capitalize(),
                None,
            ),
        ],
        4,
    )


def _make_cue_prefix(kind: str, rng: random.Random) -> str:
    role, templates = rng.choice(list(_CUE_TEMPLATES[kind].items()))
    return rng.choice(templates).format(rng.choice(CUES[role].split()))


def _make_value(kind: str, rng: random.Random) -> str:
    alphabets = {"#": string.digits, "?": string.ascii_uppercase}
    return "".join(
        rng.choice(alphabets.get(char, char))
        for char in rng.choice(_VALUE_FORMATS[kind])
    )


def _word(rng: random.Random) -> str:
    return "".join(rng.choices(string.ascii_lowercase, k=rng.randint(4, 9)))
