"""Groups of near-duplicate texts against a comparison of all pairs. All texts are made up."""

import random

import pytest

from lanewatch.llm import near_duplicates


def _groups(texts):
    """{key: smallest key reachable} by comparing each text with each other."""
    sets = {}
    for key, text in texts:
        words = (text or "").lower().split()
        sets[key] = {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()
    names = {key: key for key in sets}

    def name(key):
        while names[key] != key:
            key = names[key]
        return key

    for a in sets:
        for b in sets:
            if a < b and sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                low, high = sorted((name(a), name(b)))
                names[high] = low
    return {key: name(key) for key in sets}


def _edited(words, random_, edits):
    """Copies with words replaced, put in or left out, and some cut short."""
    words = list(words)
    for _ in range(edits):
        at = random_.randrange(len(words))
        words[at:at + random_.choice((0, 1, 1, 1))] = random_.choice(([f"new{random_.randrange(40)}"], [f"new{random_.randrange(10 ** 6)}"], []))
    return words[:len(words) - random_.choice((0, 0, 0, random_.randrange(40)))]


@pytest.mark.parametrize("short_list", [2, near_duplicates.SHORT_LIST])
def test_large_groups_of_edited_copies(spark, monkeypatch, short_list):
    monkeypatch.setattr(near_duplicates, "SHORT_LIST", short_list)
    random_ = random.Random(short_list)
    base, other = ([f"{c}{random_.randrange(10 ** 6)}" for _ in range(100)] for c in "ab")
    kinds = [base, base[:50] + other[:50], other]
    texts = [(i, " ".join(_edited(random_.choice(kinds), random_, random_.randrange(9)))) for i in range(260)]
    texts += [(300, None), (301, ""), (302, texts[0][1]), (303, "one two"), (304, "One  two"), (305, " ".join(base * 30))]
    found = near_duplicates.near_duplicate_groups(spark.createDataFrame(texts, "doc_id long, text string")).collect()
    expected = _groups(texts)
    assert len({*expected.values()}) > 20
    assert {r.doc_id: r.component_id for r in found} == expected and len(found) == len(texts)


def test_phrases_of_unrelated_texts_cause_few_comparisons(spark, monkeypatch):
    compared = []
    compare = near_duplicates._compare
    monkeypatch.setattr(near_duplicates, "_compare", lambda docs, described, pairs: compared.append(pairs.count()) or compare(docs, described, pairs))
    random_ = random.Random(5)
    word = lambda: f"w{random_.randrange(10 ** 9)}"
    phrases = [" ".join(word() for _ in range(7)) for _ in range(40)]
    texts = [(i, " ".join(" ".join([phrases[(i * 7 + k * k) % 40], *(word() for _ in range(40))]) for k in range(5))) for i in range(150)]
    texts.append((150, texts[0][1] + " end"))
    found = near_duplicates.near_duplicate_groups(spark.createDataFrame(texts, "doc_id long, text string")).collect()
    assert {r.doc_id: r.component_id for r in found} == _groups(texts)
    assert sum(compared) < 200
