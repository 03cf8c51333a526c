"""The dataset manifest and the mix of sources against plain versions. The texts are made up for the test."""

from collections import Counter
from hashlib import sha256
from zlib import crc32

import pytest

from silicast.llm import manifest, mixing

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long, number string, tree string"


def _stored(spark, folder, rows):
    spark.createDataFrame(rows, DOCUMENTS).write.parquet(f"{folder}/documents.parquet")
    return str(folder)


def _digest(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def _plain_paths(leaves):
    """The root, and for each leaf the nodes before and behind its own on every level."""
    level, at, paths = leaves, list(range(len(leaves))), [[] for _ in leaves]
    while len(level) > 1:
        for path, own in zip(paths, at):
            run = own // 8 * 8
            path.append((level[run:own], level[own + 1:run + 8]))
        level, at = [_digest(*level[i:i + 8]) for i in range(0, len(level), 8)], [x // 8 for x in at]
    return level[0], paths


def test_positions_follow_from_subtree_sizes():
    for leaves in (1, 2, 8, 9, 64, 65, 100, 513):
        nodes, levels = [bytes([i % 256, i // 256]) * 16 for i in range(leaves)], manifest.levels_above(leaves)
        log = manifest.append_log(nodes, levels)
        level = nodes
        for height in range(levels + 1):
            assert [log[manifest.log_position(height, i, leaves, levels)] for i in range(len(level))] == level
            level = [manifest.combined(level[i:i + 8]) for i in range(0, len(level), 8)]
        assert len(set(log)) == len(log)


@pytest.mark.parametrize("subtree_levels", [1, 4])
def test_manifest_equals_a_plain_tree(spark, tmp_path, monkeypatch, subtree_levels):
    # One level for each builder gives several tiers on few rows.
    monkeypatch.setattr(manifest, "LEVELS", subtree_levels)
    monkeypatch.setattr(manifest, "SUBTREE", 8 ** subtree_levels)
    rows = [(i, None if i % 7 == 0 else f"Text {i} É", "en" if i < 90 else None if i < 92 else f"l{i}", None if i % 5 else "s", i, "x", None)
            for i in range(101)]
    rows += [(3, "Same key", "en", None, None, None, None)] * 2
    found = {}
    for row in manifest.document_manifest(spark, _stored(spark, tmp_path / "docs", rows)).collect():
        found.setdefault(row.doc_id, []).append(row)

    plain = lambda value: "-" if value is None else f"{len(str(value).encode())}:{value}"
    leaf = lambda row, text: _digest(*map(plain, (row[0], row[3], row[2], row[4], text)))
    groups = {}
    for row in rows:
        groups.setdefault(row[2], []).append((row[0], leaf(row, row[1]), row))
    names = sorted(groups, key=lambda name: (name is not None, name))
    trees = {name: _plain_paths([x[1] for x in sorted(groups[name], key=lambda x: x[:2])]) for name in names}
    root, upper = _plain_paths([trees[name][0] for name in names])
    expected = {}
    for name, beyond in zip(names, upper):
        for (doc_id, own, row), path in zip(sorted(groups[name], key=lambda x: x[:2]), trees[name][1]):
            path = path + beyond
            changed = row[1] and crc32(str(doc_id).encode()) % 3 == 0
            digest = leaf(row, "".join(c.lower() if c.isascii() else c for c in row[1])) if changed else own
            for before, behind in path:
                digest = _digest(*before, digest, *behind)
            proof = _digest(*[x for before, behind in path for x in before + behind])
            expected.setdefault(doc_id, []).append((own, trees[name][0], root, proof, digest, digest == root))
    assert {k: sorted(tuple(r)[1:] for r in v) for k, v in found.items()} == {k: sorted(v) for k, v in expected.items()}
    assert any(not r.verified for v in found.values() for r in v)


def test_manifest_and_mix_of_nothing(spark, tmp_path):
    folder = _stored(spark, tmp_path / "docs", [])
    assert manifest.document_manifest(spark, folder).count() == 0
    assert mixing.document_mix(spark, folder).count() == 0


def _plain_targets(sizes, mix_size=1.5, uses=2):
    """Shares the mix by weight again and again until no source is above its limit."""
    names = sorted(sizes, key=lambda name: (name is None, name or ""))
    weights = {name: (3, 1, 2)[i % 3] for i, name in enumerate(names)}
    left, open_, targets = mix_size * sum(sizes.values()), set(names), {}
    while open_:
        unit = left / sum(weights[x] for x in open_)
        full = {x for x in open_ if weights[x] * unit >= uses * sizes[x]}
        if not full:
            return targets | {x: weights[x] * unit for x in open_}
        for name in full:
            targets[name] = uses * sizes[name]
            left -= targets[name]
        open_ -= full
    return targets


def test_mix_meets_its_targets(spark, tmp_path):
    texts = {"a": 40, "b": 300, "c": 5, "d": 90, "e": 1, "É": 60, None: 25}
    rows = [(len(source or "") * 10_000 + 1_000 * k + i, "w\x0b" * (i * 37 % 211), None, source, None, None, None)
            for k, (source, count) in enumerate(texts.items()) for i in range(count)]
    rows += [(-1, None, None, "only nulls", None, None, None), (-2, "w " * 50_000, None, "d", None, None, None), (-3, "a b", None, "b", None, None, None), (-3, "a b", None, "b", None, None, None)]
    result = mixing.document_mix(spark, _stored(spark, tmp_path / "docs", rows))
    found = result.collect()
    assert sorted(map(tuple, found)) == sorted(map(tuple, result.collect())) and len(found) == len(rows)
    source_of = {row[0]: row[3] for row in rows}
    sizes, taken = Counter(), Counter()
    for row in found:
        assert 0 <= row.taken <= 2 * row["size"]
        sizes[source_of[row.doc_id]] += row["size"]
        taken[source_of[row.doc_id]] += row.taken
    targets = _plain_targets(sizes)
    for row in found:
        name = source_of[row.doc_id]
        assert row.source_size == sizes[name] and row.target == pytest.approx(targets[name])
        assert abs(taken[name] - row.target) <= 0.5


def test_schedule_keeps_shares_at_every_length(spark):
    blocks = [1, 300, 77, 0, 622]
    sources = spark.createDataFrame(list(enumerate(blocks)), "source_number long, blocks long")
    slots = mixing.schedule(sources, sum(blocks)).orderBy("slot").collect()
    seen = Counter()
    for at, row in enumerate(slots, 1):
        assert row.nth == seen[row.source_number]
        seen[row.source_number] += 1
        if at <= 900:
            assert all(abs(seen[i] - at * count / 1000) < 6 for i, count in enumerate(blocks))
    assert [seen[i] for i in range(5)] == blocks


def test_pieces_of_a_mix_cover_documents_in_order(spark):
    docs = spark.createDataFrame([(i, "w " * 700, "s") for i in range(20)], "doc_id long, text string, source string")
    laid, sources = mixing.measured(docs, mix_size=1.0)
    pieces = mixing.mixed(laid, sources, block_words=500).orderBy("slot").collect()
    assert sorted((p.key, p.first, p.last) for p in pieces)[0][1] == 0
    words = Counter((p.key, w) for p in pieces for w in range(p.first, p.last))
    assert len(words) == 20 * 700 and set(words.values()) == {1}
    assert set(Counter({p.slot: 0 for p in pieces}).values()) == {0}
    assert all(sum(p.last - p.first for p in pieces if p.slot == slot) == 500 for slot in {p.slot for p in pieces})
