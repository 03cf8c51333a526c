"""Near-duplicates, repeated lines and leaked test items against brute force, on texts made up for the test."""

import random
from itertools import combinations

import numpy as np

from silicast.llm import decontamination, line_dedup, near_duplicates

WORDS = [a + b + c for a in "bdfgk" for b in "aeiou" for c in "lmnrst"]


def _text(rng, n):
    return " ".join(rng.choice(WORDS) for _ in range(n))


def _edited(rng, text, edits):
    words = text.split()
    for _ in range(edits):
        words[rng.randrange(len(words))] = rng.choice(WORDS)
    return " ".join(words)


def _shingles(text):
    words = (text or "").lower().split()
    return {tuple(words[i:i + 3]) for i in range(max(1, len(words) - 2))} if words else set()


def test_groups_equal_brute_force(spark):
    rng = random.Random(5)
    texts = [None, "", " \n", "two words", "Two  WORDS"]
    for size in (30, 90, 400):
        base = _text(rng, size)
        texts += [base, base] + [_edited(rng, base, rng.randint(0, size // 15)) for _ in range(40)]
    sets, group = [_shingles(t) for t in texts], list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        if 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]) > 0:
            old, new = max(group[a], group[b]), min(group[a], group[b])
            group = [new if x == old else x for x in group]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)] + [(None, texts[5], 1)], "doc_id long, text string, component_id int")
    rows = near_duplicates.near_duplicates(docs, width=3, percent=85).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in rows if r.doc_id is not None} == {
        i: (len(sets[i]), group[i], group[i] == i) for i in range(len(texts))}
    assert [(r.component_id, r.kept) for r in rows if r.doc_id is None] == [(None, True)]


def test_copies_changed_too_much_are_not_compared_pair_by_pair(spark):
    """Of 60 sets with 80 shingles in common and 20 of their own only the planted pair can be alike."""
    rng = np.random.default_rng(3)
    common, other = rng.integers(-2 ** 62, 2 ** 62, 80), rng.integers(-2 ** 62, 2 ** 62, 100)
    sets = [np.concatenate([common, rng.integers(-2 ** 62, 2 ** 62, 20)]) for _ in range(60)]
    sets += [other, np.concatenate([other[:95], rng.integers(-2 ** 62, 2 ** 62, 5)])]
    full = spark.createDataFrame([(i, x.tolist(), near_duplicates._parities(x).tolist()) for i, x in enumerate(sets)],
                                 "set_id long, shingles array<long>, parities array<long>")
    lists = spark.createDataFrame([(i, 100, i, 7) for i in range(len(sets))], "set_id long, n int, component long, value long")
    assert [tuple(row) for row in near_duplicates._across(lists, full, 85).collect()] == [(60, 61)]


def test_alike_sets_found_apart_are_compared_with_a_few_of_them(spark):
    """60 sets that are all alike, but in different groups, make 4 pairs each at most and not 59."""
    rng = np.random.default_rng(3)
    common = rng.integers(-2 ** 62, 2 ** 62, 98)
    sets = [np.concatenate([common, rng.integers(-2 ** 62, 2 ** 62, 2)]) for _ in range(60)]
    full = spark.createDataFrame([(i, x.tolist(), near_duplicates._parities(x).tolist()) for i, x in enumerate(sets)],
                                 "set_id long, shingles array<long>, parities array<long>")
    lists = spark.createDataFrame([(i, 100, i, 7) for i in range(len(sets))], "set_id long, n int, component long, value long")
    pairs = [tuple(row) for row in near_duplicates._across(lists, full, 85, heads=4).collect()]
    assert len(pairs) == 59 + 58 + 57 + 56 and {i for pair in pairs for i in pair} == set(range(60))
    assert near_duplicates._across(lists, full, 85).count() == 60 * 59 // 2


def test_repeated_lines_go_and_the_first_stays(spark):
    line = "This line is long enough to be compared with the others."
    docs = [(1, f"{line}\nshort\nOwn line of the first document, also long enough."), (2, f"short\n{line}\n{line.replace('long', 'lung')}"),
            (3, None), (4, ""), (5, line.replace("line", "cable"))]
    rows = line_dedup.without_repeated_lines(spark.createDataFrame(docs, "doc_id long, text string")).collect()
    assert {r.doc_id: (r.text, r.removed_lines) for r in rows} == {1: (docs[0][1], 0), 2: ("short", 2), 3: (None, 0), 4: ("", 0), 5: (docs[4][1], 0)}


def test_very_long_lines_are_compared_too(spark):
    line = "Heading " + "e" * 1_022
    docs = spark.createDataFrame([(1, line), (2, line + "e")], "doc_id long, text string")
    assert [r.doc_id for r in line_dedup.repeated_lines(docs).collect()] == [2]


def test_edited_test_items_are_found(spark):
    rng = random.Random(9)
    items = [_text(rng, 40) for _ in range(5)] + [None, "too short"]
    docs = [(0, _text(rng, 300)), (1, f"{_text(rng, 80)} {items[1].upper()} {_text(rng, 80)}"), (2, f"{_text(rng, 50)}\n{_edited(rng, items[2], 4)}"),
            (3, None), (4, "too short"), (5, items[1]), (5, items[1])]
    leaks = decontamination.contaminated(spark.createDataFrame(docs, "doc_id long, text string"),
                                         spark.createDataFrame(list(enumerate(items)), "item_id long, text string")).collect()
    assert {(r.doc_id, r.item_id) for r in leaks} == {(1, 1), (2, 2), (5, 1)} and len(leaks) == 3


def _leaks(spark, docs, items):
    tables = [spark.createDataFrame(list(enumerate(texts)), f"{key} long, text string") for key, texts in (("doc_id", docs), ("item_id", items))]
    return {(r.doc_id, r.item_id): r.score for r in decontamination.contaminated(*tables).collect()}


def test_exact_copies_do_not_hide_an_edited_one(spark):
    rng = random.Random(10)
    item = _text(rng, 40)
    words = item.split()
    for place in (6, 13, 20, 26, 33):
        words[place] = "changed"
    found = _leaks(spark, [*[f"{_text(rng, 60)} {item}"] * 3, f"{_text(rng, 60)} {' '.join(words)} {_text(rng, 60)}", _text(rng, 200)], [item])
    assert set(found) == {(i, 0) for i in range(4)} and found[3, 0] >= 0.81


def test_copies_without_a_long_unchanged_run_are_found(spark):
    rng = random.Random(11)
    item, short = _text(rng, 40), _text(rng, 9)
    fifth = " ".join("changed" if i % 5 == 4 else word for i, word in enumerate(item.split()))
    longer = " ".join(f"{word} new" if i % 3 == 2 else word for i, word in enumerate(item.split()))
    middle = " ".join("changed" if i == 4 else word for i, word in enumerate(short.split()))
    found = _leaks(spark, [f"{_text(rng, 60)} {text} {_text(rng, 60)}" for text in (fifth, longer, middle, "")], [item, short])
    assert set(found) == {(0, 0), (1, 0), (2, 1)} and found[2, 1] >= 0.83
