import random

import pytest


def _prose(seed: int, words: int) -> str:
    r = random.Random(seed)
    return " ".join("".join(r.choice("abcdefghij") for _ in range(r.randint(2, 8)))
                    for _ in range(words))


# Invented texts: nulls, blanks, ties, copies, edits, odd characters and long repeats.
PASSAGE = _prose(1, 60)
LONG = _prose(2, 30_000)
ODD_TEXTS = [
    None, "", "  \n\t ", "one", "One TWO three", "a a a a a a a a a a a a", "x" * 5000, "x" * 450,
    PASSAGE, PASSAGE, PASSAGE.upper(), PASSAGE + " and a new end", _prose(3, 80),
    _prose(4, 90) + " " + PASSAGE + " " + _prose(5, 90), _prose(6, 40) + PASSAGE[:199] + "é",
    "é" * 120, "ü" + "é" * 120, "line of text here\n" * 40, LONG, LONG[:90_000] + " changed " + LONG[90_000:],
    "Released under the MIT License. mit-license, apache license", "GNU General\nPublic  License (v3)",
    "the general public license license mit mit license", "***** $$$ ### <b>|</b>\n\n***** $$$ ### <b>|</b>",
    "Ünïcode mit license straße 中文 字", "\x00 zero \x00 byte", "a\r\nb\r\nb\r\n\x0bb",
]


@pytest.fixture(scope="session")
def odd_rows():
    return list(enumerate(ODD_TEXTS))
