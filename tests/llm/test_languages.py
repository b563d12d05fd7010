"""Language names of made-up texts in languages whose words come from different syllables."""

from __future__ import annotations

import random

import pytest

from tickline.llm.languages import learn_languages, name_languages

SYLLABLES = {"xa": ["the", "ing", "wh", "er", "st"], "xb": ["ción", "os", "ja", "rr", "ue"], "xc": ["sch", "ü", "ein", "ver", "tz"]}


def written(lang: str, words: int, pick: random.Random) -> str:
    return " ".join("".join(pick.choices(SYLLABLES[lang], k=pick.randint(1, 4))) for _ in range(words))


@pytest.fixture(scope="module")
def model(spark):
    pick = random.Random(1)
    known = [(lang, written(lang, 80, pick)) for lang in SYLLABLES for _ in range(40)] + [("xa", None), (None, "rr")]
    return learn_languages(spark.createDataFrame(known, "lang string, text string"))


def named(docs, model) -> dict:
    return {row.doc_id: [(lang, share) for lang, share in row.languages] for row in name_languages(docs, model).collect()}


def test_texts_that_were_not_learned(table, model):
    pick = random.Random(2)
    truth = {i: pick.choice(sorted(SYLLABLES)) for i in range(200)}
    found = named(table([(i, written(lang, pick.choice([3, 30, 300]), pick)) for i, lang in truth.items()]), model)
    assert sum(found[i][0][0] == lang for i, lang in truth.items()) >= 198


def test_shares_of_a_mixed_text(table, model):
    pick = random.Random(3)
    found = named(table([(1, written("xa", 300, pick) + " " + written("xc", 100, pick)), (2, written("xb", 400, pick))]), model)
    assert [lang for lang, _ in found[1]] == ["xa", "xc"] and [lang for lang, _ in found[2]] == ["xb"]
    assert 0.6 < found[1][0][1] < 0.85


def test_odd_texts(table, odd_rows, model):
    found = named(table([*odd_rows, (20, "12 &&& 7"), (21, "é")]), model)
    assert len(found) == len(odd_rows) + 2
    assert all(found[i] == [] for i in (1, 2, 3, 20)) and all(found[i] for i in (4, 5, 8, 21, None))
    assert found[5] == found[6]


def test_empty_tables(table, model):
    assert named(table([]), model) == {}
    nothing = learn_languages(table([]).selectExpr("source AS lang", "text"))
    assert nothing.languages == [] and named(table([(1, "word")]), nothing) == {1: []}
