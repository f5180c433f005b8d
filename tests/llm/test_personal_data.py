"""Surrogates for personal data.  All persons, numbers and addresses are made up for the tests."""

from __future__ import annotations

import re

import pytest

from spendlens.llm.personal_data import FIRST_NAMES, distinct_surrogates, replace_personal_data

TEXTS = [
    "Call +1 (212) 555-0147 or +12125550147, write to Jo.Doe7@mail.example.com or jo.doe7@mail.example.com.",
    "Server 10.20.30.40 took card 4111 1111 1111 1111, that is 4111111111111111.",
    "Dr. Smith met Mary Smith and Herr Müller; later SSN 123-45-6789 was read.",
    "Тут господин Петров и Анна Петрова, 7 of 12 agreed in 2024 at 3.14 or 1.2.3.",
    "Nothing personal here, 12 apples.",
]


@pytest.fixture(scope="module")
def rewritten(spark):
    rows = [(i, t, "x") for i, t in enumerate(TEXTS)] + [(9, None, "x"), (None, "", "x"), (0, TEXTS[0], "x"), (10, "y " * 300000 + "1.2.3.4", "x")]
    found = replace_personal_data(spark.createDataFrame(rows, "doc_id long, text string, entity string")).collect()
    assert len(found) == len(rows) and all(r["entity"] == "x" for r in found)
    return {r["doc_id"]: r["text"] for r in found}


def test_originals_are_gone_and_the_rest_stays(rewritten):
    everything = "\n".join(t or "" for t in rewritten.values())
    for part in ("555-0147", "125550147", "oe7@", "10.20.30.40", "1111", "Smith", "Müller", "Mary", "123-45", "Петров", "Анна"):
        assert part not in everything
    assert rewritten[4] == TEXTS[4] and rewritten[9] is None and rewritten[None] == ""
    assert rewritten[3].endswith(", 7 of 12 agreed in 2024 at 3.14 or 1.2.3.")


def test_same_entity_same_surrogate_in_its_format(rewritten):
    phones = re.fullmatch(r"Call (\+1 \(\d{3}\) \d{3}-\d{4}) or (\+1\d{10}), write to (\S+@\S+\.\S+) or (\S+)\.", rewritten[0])
    assert re.sub(r"\D", "", phones[1]) == phones[2][1:] and phones[3] == phones[4]
    cards = re.search(r"card (4\d{3} \d{4} \d{4} \d{4}), that is (\d{16})\.", rewritten[1])
    assert cards[1].replace(" ", "") == cards[2]
    names = re.match(r"Dr\. ([A-Z][a-z]+) met (\w+) ([A-Z][a-z]+) and Herr [A-Z][a-z]+;", rewritten[2])
    assert names[1] == names[3] and names[2] in FIRST_NAMES[1]
    assert re.match(r"Тут господин [А-Я][а-я]+ и (\w+) [А-Я][а-я]+,", rewritten[3])[1] in FIRST_NAMES[3]


def test_crowded_surrogates_stay_distinct(spark):
    letters = "bcdfghklmn"
    rows = [("surname", a + v + b) for a in letters for v in "aeo" for b in letters]
    found = distinct_surrogates(spark.createDataFrame(rows, "kind string, identity string"), "k").collect()
    made = {r["surrogate"] for r in found}
    assert len(found) == len(rows) == len(made) and not made & {i for _, i in rows}


def test_addresses_and_names_in_any_script(spark):
    texts = ["写信给 王小明@例子.中国 吧", "γράψε στο νίκος@παράδειγμα.ελ", "إلى محمد@مثال.مصر", "ა@ბ.გ", "_@-.-", "٣@٤.٥", "Mr Παπαδόπουλος"]
    found = [r["text"] for r in replace_personal_data(spark.createDataFrame([(t,) for t in texts], "text string")).collect()]
    assert len(found) == len(texts) and not set(found) & set(texts)
    everything = " ".join(found)
    assert re.search(r"写信给 [\u4e00-\u9fff]{3,}@[\u4e00-\u9fff]{2}\.[\u4e00-\u9fff]{2} 吧", everything)
    assert re.search(r"στο [α-ω]{5,}@[α-ω]{10}\.[α-ω]{2}", everything) and re.search(r"Mr [Α-Ω][α-ω]+", everything)
    assert not re.search("王小明|νίκος|محمد|Παπαδόπουλο", everything)


def test_later_mentions_read_the_same(spark):
    texts = [
        "Mary Smith called. Later Smith paid Mary, not Smithson.", "Dr Jennifer Smith-Jones met Mr McDonald. Jennifer left McDonald.",
        "Call +1 (212) 555-0147 or (212) 555-0147.", "Smith alone is a trade, and Mary a ship. Peter. Then he left.",
    ]
    rows = replace_personal_data(spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")).collect()
    found = {r["doc_id"]: r["text"] for r in rows}
    first, last = re.fullmatch(r"(\w+) (\w+) called\. Later \2 paid \1, not Smithson\.", found[0]).groups()
    assert first in FIRST_NAMES[1] and first != "Mary" and last != "Smith"
    names = re.fullmatch(r"Dr (\w+) ([\w-]+) met Mr (\w+)\. \1 left \3\.", found[1]).groups()
    assert not set(names) & {"Jennifer", "Smith-Jones", "McDonald"}
    phone = re.fullmatch(r"Call \+1 (\(\d{3}\) \d{3}-\d{4}) or \1\.", found[2])[1]
    assert phone != "(212) 555-0147" and found[3] == texts[3]


def test_no_rows(spark):
    assert replace_personal_data(spark.createDataFrame([], "text string")).count() == 0


def test_endless_addresses_and_names(spark):
    texts = ["a@b" + ".c" * 50000, "Dr" + " Ann" * 50000, "Mary" + " Anna" * 50000 + " Miller", "Mr Ann" + "-Bo" * 50000]
    found = [r["text"] for r in replace_personal_data(spark.createDataFrame([(t,) for t in texts], "text string")).collect()]
    assert len(found) == len(texts) and not set(found) & set(texts)
