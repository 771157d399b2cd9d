"""Deduplication against brute force over small made-up texts."""

import hashlib
import random
import re
from collections import defaultdict
from itertools import combinations

import pyarrow as pa
import pytest

from pipecleaner.llm import line_dedup, near_duplicates
from pipecleaner.llm.components import connected_components
from pipecleaner.llm.exact_dedup import drop_copies, label_copies
from pipecleaner.llm.line_dedup import LineIndex
from pipecleaner.llm.near_duplicates import drop_near_duplicates, near_duplicate_groups
from pipecleaner.llm.passage_dedup import remove_repeated_passages
from pipecleaner.llm.words import rolling, word_hashes

SPACE = " \t\n\v\f\r"


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower(text):
    return "".join(c.lower() if c.isascii() else c for c in text)


def made_up_texts():
    """Random word sequences, copies with a few changed words, shared passages and odd rows."""
    draw = random.Random(5)
    some = lambda n: [f"w{draw.randrange(3000)}" for _ in range(n)]
    passage, rows = some(30), []
    for i in range(12):
        base = some(draw.choice([3, 8, 40, 150, 400]))
        for changes in range(5):
            text = list(base)
            for _ in range(changes * len(base) // 100):
                text[draw.randrange(len(text))] = "changed"
            rows.append(" ".join(text[:20] + passage * (i % 3 == 0) + text[20:]))
    rows += [None, "", " \n\t", "É é", "one", "ONE", "one\x1cword", "w " * 5000, passage[0] + " " + passage[1]]
    return list(enumerate(rows, 100))


def near_groups(rows, width, percent):
    sets = {}
    for i, text in rows:
        found = words(lower(text or ""))
        sets[i] = {tuple(found[j : j + width]) for j in range(max(1, len(found) - width + 1))} if found else set()
    group = {i: i for i in sets}
    for a, b in combinations(sets, 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
            old, new = sorted((group[a], group[b]), reverse=True)
            group = {i: new if g == old else g for i, g in group.items()}
    return sorted((i, len(s), group[i]) for i, s in sets.items())


def test_near_duplicates_match_brute_force(spark, documents):
    rows = made_up_texts()
    got = near_duplicate_groups(documents(rows), width=4, percent=85)
    want = near_groups(rows, 4, 85)
    assert sorted(map(tuple, got.collect())) == want
    assert len({g for _, _, g in want}) < len(rows) - 20


def linked(shape):
    draw = random.Random(4)
    return {
        "chain": [(i, i + 1) for i in range(1000)],
        "shuffled chain": list(zip(order := draw.sample(range(300), 300), order[1:])),
        "star": [(500, i) for i in range(400)],
        "random": [(draw.randrange(400), draw.randrange(400)) for _ in range(230)],
    }[shape]


@pytest.mark.parametrize("shape", ["chain", "shuffled chain", "star", "random"])
def test_components(spark, shape):
    links = linked(shape)
    group = {i: i for link in links for i in link if link[0] != link[1]}
    for a, b in links:
        if a != b and group[a] != group[b]:
            old, new = sorted((group[a], group[b]), reverse=True)
            group = {i: new if g == old else g for i, g in group.items()}
    found = connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    assert sorted(map(tuple, found)) == sorted(group.items())


def test_chain_of_versions(spark, documents):
    # each version of a text is near the next one only
    base = [f"w{i}" for i in range(600)]
    rows = [(i, " ".join(base[12 * i : 12 * i + 240])) for i in range(30)]
    want = near_groups(rows, 4, 85)
    assert {g for *_, g in want} == {0}
    assert sorted(map(tuple, near_duplicate_groups(documents(rows), 4, 85).collect())) == want


def test_large_group_of_near_copies(spark, documents):
    base = [f"w{i}" for i in range(80)]
    rows = [(i, " ".join(base[:i] + [f"x{i}"] + base[i + 1 :])) for i in range(60)]
    assert sorted(map(tuple, near_duplicate_groups(documents(rows), 4, 85).collect())) == near_groups(rows, 4, 85)
    kept = drop_near_duplicates(documents(rows + [(None, "no id")]), 4, 85)
    assert kept.columns == ["doc_id", "text", "source", "n_words", "id"]
    assert {r.doc_id for r in kept.collect()} == {g for _, _, g in near_groups(rows, 4, 85)} | {None}


def test_copies_with_too_many_changes_are_hardly_compared(spark, documents, monkeypatch):
    """Texts that share many blocks but no link meet once per set of members, and sketches tell them apart."""
    rows = []
    for i in range(20):
        changed = {4 * i + 80 * k for k in range(5)}
        rows.append((i, " ".join(f"x{i}-{at}" if at in changed else f"w{at}" for at in range(400))))
    seen, still_apart = [], near_duplicates._still_apart

    def compared(apart, percent):
        seen.extend([apart.collect(), still_apart(apart, percent).count()])
        return still_apart(apart, percent)

    monkeypatch.setattr(near_duplicates, "_still_apart", compared)
    assert sorted(map(tuple, near_duplicate_groups(documents(rows), 4, 85).collect())) == near_groups(rows, 4, 85)
    members = defaultdict(list)
    for row in seen[0]:
        members[row.key].append(row.id)
    assert members and len({tuple(sorted(ids)) for ids in members.values()}) == len(members)
    assert seen[1] < 10


def test_exact_copies(spark, documents):
    rows = [(i, f"text {i % 4}" if i < 40 else f"rare {i // 2}") for i in range(60)]
    rows += [(None, "text 1"), (70, None), (71, ""), (72, "x"), (72, "x")]
    got = label_copies(documents(rows), frequent=2).collect()
    groups = defaultdict(list)
    for i, text in rows:
        groups[text or ""].append(i)
    assert len(got) == len(rows)
    for row in got:
        (group,) = [g for t, g in groups.items() if hashlib.sha256(t.encode()).hexdigest() == row.text_sha256]
        assert (row.keep_id, row.group_size) == (max(i for i in group if i is not None), len(group))
        assert not row.kept or row.doc_id == row.keep_id
    assert sum(r.kept for r in got) == len(groups)
    kept = drop_copies(documents(rows), frequent=2)
    assert kept.columns == ["doc_id", "text", "source", "n_words", "id"]
    assert sorted((r.text or "", r.doc_id) for r in kept.collect()) == sorted(
        (t, max(i for i in g if i is not None)) for t, g in groups.items()
    )


def without_passages(rows, width):
    seen, out = set(), []
    for i, text in sorted(rows):
        found, gone = words(text), set()
        for k in range(len(found) - width + 1):
            window = tuple(found[k : k + width])
            gone.update(range(k, k + width) if window in seen else ())
            seen.add(window)
        out.append((i, len(found), len(gone), " ".join(w for k, w in enumerate(found) if k not in gone)))
    return out


def test_passages_match_brute_force(spark, documents):
    rows = made_up_texts()
    got = sorted(map(tuple, remove_repeated_passages(documents(rows)).collect()))
    assert got == without_passages(rows, 20)
    assert sum(r[2] for r in got) > 5000


def test_different_passages_whose_hashes_half_agree_stay(spark, documents):
    phrase = " ".join(f"p{i}" for i in range(71557, 71565))  # both windows are filed under this phrase
    rows = [(i, phrase + "".join(f" {i}.{j}" for j in range(12))) for i in (21638, 121987)]
    one, other = (int(rolling(word_hashes(pa.array([text]))[0], 20)[0]) for _, text in rows)
    assert one != other and one >> 32 == other >> 32
    assert [r.n_removed for r in remove_repeated_passages(documents(rows)).collect()] == [0, 0]


def test_rows_that_repeat_an_id_keep_their_text(spark, documents):
    text = " ".join(f"w{i}" for i in range(50))
    rows = [(1, text), (1, text), (None, text), (2, "short")]
    got = sorted((r.doc_id or 99, r.n_removed) for r in remove_repeated_passages(documents(rows)).collect())
    assert got == [(1, 0), (1, 0), (2, 0), (99, 50)]


def without_lines(rows):
    key = lambda line: lower(line.strip(SPACE))
    held = defaultdict(set)
    for i, text in rows:
        for line in (text or "").split("\n"):
            held[key(line)].add(i)
    drop = lambda i, line: len(key(line)) >= 40 and len(held[key(line)]) >= 5 and i != max(held[key(line)])
    out = []
    for i, text in rows:
        lines = (text or "").split("\n")
        kept = [line for line in lines if not drop(i, line)]
        out.append((i, len(lines), len(lines) - len(kept), "\n".join(kept)))
    return sorted(out)


def test_line_index_inserts_and_deletes(spark, documents):
    shared = "A line that many documents repeat, of over forty characters"
    rows = [(i, f"start {i}\n {shared.upper() if i % 2 else shared}\t\nend\n" + "é" * 40 * (i % 2)) for i in range(9)]
    rows += [(20, None), (21, ""), (22, "\n\n"), (23, shared)]
    clean = lambda index, some: sorted(map(tuple, index.clean(documents(some)).collect()))
    index = LineIndex.of(documents(rows[:3]))
    assert clean(index, rows[:3]) == without_lines(rows[:3])
    index = index.insert(documents(rows[3:]))
    assert clean(index, rows) == without_lines(rows)
    assert sum(r[2] for r in without_lines(rows)) > 5
    index = index.delete(documents(rows[4:]))
    assert clean(index, rows[:4]) == without_lines(rows[:4])


def test_line_filters_grow_with_their_keys(documents, monkeypatch):
    monkeypatch.setattr(line_dedup, "KEYS_PER_SHARD", 8)
    lines = [f"line {i} that many of these made-up documents share" for i in range(60)]
    rows = [(i, "\n".join(lines[: 3 + i])) for i in range(40)] + [(50, "\n".join(lines)), (50, lines[0]), (51, lines[0] * 20_000)]
    first, unique = rows[:6], [r for r in rows if r != (50, lines[0])]
    index = LineIndex.of(documents(first))
    grown = index.insert(documents(rows[6:]))
    assert index.shards == 1 < grown.shards
    assert sorted(map(tuple, grown.clean(documents(unique)).collect())) == without_lines(unique)
    # a document that is not held stays whole
    assert [r.n_dropped for r in grown.clean(documents([(99, lines[0])])).collect()] == [0]


def test_empty_tables(spark, documents):
    none = documents([(1, "x")]).limit(0)
    assert label_copies(none).count() == near_duplicate_groups(none).count() == 0
    assert remove_repeated_passages(none).count() == LineIndex.of(none).clean(none).count() == 0
