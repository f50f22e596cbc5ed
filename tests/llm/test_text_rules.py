"""Line rules on ordinary sentences, and personal data in texts with very long runs."""

from __future__ import annotations

import time

import pytest

from marketstar.llm import personal_data
from marketstar.llm.quality import _MARK, LineRules, line_fails


def fails(line):
    return line_fails(line, sum(bool(_MARK[b]) for b in line.encode()), LineRules())


@pytest.mark.parametrize("line", [
    "Copyright law protects the work of authors in many lands.",
    "The privacy policy debate in parliament lasted for nine hours.",
    "\"No,\" she said, \"I can't, won't, and shan't.\" \"Why,\" he asked, \"not?\"",
])
def test_ordinary_lines_stay(line):
    assert not fails(line)


@pytest.mark.parametrize("line", [
    "Copyright 2024 Example Press", "© Example Press", "All rights reserved.", "Privacy Policy and Terms of Use",
    "This work is licensed under the GNU General Public License, version 3.", "Home | News | About | Contact | Login", "*** $$$ ### buy now ### $$$ ***",
])
def test_furniture_fails(line):
    assert fails(line)


def test_addresses_with_endless_digits():
    # Invented addresses: the first is valid whatever the number of leading zeros, the second is too large.
    text = "0" * 5000 + "1.2.3.4 and " + "9" * 5000 + ".2.3.4"
    assert personal_data.known_entities(text) == [("ip", 0, 5007)]


def test_contexts_are_whole_words_of_the_line():
    long = "x" * 500
    assert personal_data.words_before(f"a\nb {long} call 555", len(long) + 10) == [long, "call"]
    assert personal_data.words_before("first\n555", 6) == [] and personal_data.words_before("one 555", 4) == ["one"]
    start = time.process_time()
    personal_data.occurrences("y" * 300_000 + " " + "1 " * 20_000)
    assert time.process_time() - start < 5
