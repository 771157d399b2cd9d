"""Quality rules, mixing, sharding, tokens, URL rules and transcripts over small made-up rows."""

import hashlib
import os
import random
import re
import struct
import zlib
from collections import Counter, defaultdict

import tiktoken
from pyspark.sql import functions as F

import corpus_pipeline
from pipecleaner.llm import source_mixing
from pipecleaner.llm.byte_bpe import decoded, encode_texts, packed, read_ranks
from pipecleaner.llm.chat_transcripts import fit_roles, parse_transcripts, plain
from pipecleaner.llm.quality_rules import measure_quality
from pipecleaner.llm.sharding import assign_shards, permuted
from pipecleaner.llm.source_mixing import mix_sources, target_sizes, training_order
from pipecleaner.llm.url_filter import judge_urls

ODD_TEXTS = [None, "", " \n\t\n", "é\x1ce 中文字 🙂🙂", "tab\tand\r\nline\x85 end  ", "x" * 30_000, "it's 12'3 <|endoftext|>"]


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def test_quality_counts(spark, documents):
    draw = random.Random(3)
    texts = ODD_TEXTS + ["the cat is on the mat " * 9, "a b c d e f g h\nz\n" * 2 + "q " * 30, "#$% " * 40]
    texts += [" ".join(draw.choice("abc") for _ in range(60)) for _ in range(5)]
    texts += [" ".join(f"word{draw.randrange(999)} the" for _ in range(40))]
    got = measure_quality(documents(list(enumerate(texts, 10))))
    assert got.columns == ["doc_id", "text", "source", "n_words", "id", "quality"]
    for row in got.collect():
        found, q = words(row.text), row.quality
        windows = Counter(tuple(found[i : i + 8]) for i in range(len(found) - 7))
        repeated = {i + k for i in range(len(found) - 7) if windows[tuple(found[i : i + 8])] > 1 for k in range(8)}
        lines = [line for line in (row.text or "").split("\n") if words(line)]
        assert (q.n_words, q.word_chars, q.n_repeat_words) == (len(found), sum(map(len, found)), len(repeated))
        assert (q.n_symbols, q.n_dup_lines) == (len(re.findall(r"[#*$%&|<>]", row.text or "")), len(lines) - len(set(lines)))
        assert q.base_failed == (len(found) < 20 or 100 * len(repeated) > 30 * len(found))
        assert not (q.kept and q.base_failed)
    assert [r.quality.kept for r in got.collect()][-1]


def test_targets_meet_weights_and_limits():
    assert target_sizes([100, 100, 100], [1, 2, 3]) == [50, 100, 150]
    assert target_sizes([10, 290, 0], [3, 1, 2]) == [30, 270, 0]


def test_mixing(spark, documents):
    rows = [(i, "word " * (1 + i % 17)) for i in range(300)] + [(400, None), (None, "no id here"), (401, "  ")]
    got = mix_sources(documents(rows)).collect()
    assert sorted(map(tuple, got), key=repr) == sorted(map(tuple, mix_sources(documents(rows)).collect()), key=repr)
    taken, target = defaultdict(int), {}
    for r in got:
        assert r.taken <= 3 * r.size and len(r.positions) >= r.taken / max(r.size, 1)
        assert all(0 <= t <= 1 for t in r.positions)
        taken[r.source_size, r.target] += r.taken
    assert all(abs(words_taken - target) <= 1 for (_, target), words_taken in taken.items())
    assert mix_sources(documents(rows).limit(0)).count() == 0
    assert [(r.taken, r.positions) for r in mix_sources(documents([(1, None), (2, " ")])).collect()] == [(0, []), (0, [])]


def test_mixing_matches_a_plain_model(spark, documents):
    rows = [(i, "word " * (1 + i % 17)) for i in range(200)] + [(None, "no id"), (5, "word " * 6), (300, "long " * 20_000)]
    table = documents(rows)
    hashed = table.select("source", F.size(F.split(F.trim("text"), " ")).alias("size"), F.xxhash64("doc_id", F.lit(0)).alias("order"), "doc_id")
    by_source = defaultdict(list)
    for r in hashed.collect():
        by_source[r.source].append((r.order, r.doc_id, r.size))
    names = sorted(by_source, key=lambda s: (s is None, s or ""))
    sizes = [sum(size for *_, size in by_source[name]) for name in names]
    want = Counter()
    for number, target in enumerate(target_sizes(sizes, [1, 2, 3, 1][: len(names)])):
        place, total = 0, sizes[number]
        rest = round(target - target // total * total)
        for _, doc_id, size in sorted(by_source[names[number]], key=lambda r: r[0]):
            want[doc_id, size, total, int(target // total * size + max(0, min(size, rest - place)))] += 1
            place += size
    got = mix_sources(table).collect()
    assert Counter((r.doc_id, r.size, r.source_size, r.taken) for r in got) == want
    first = {total: (1.5, 1.0, 0.5)[number % 3] for number, total in enumerate(sizes)}
    for r in got:  # words demanded until each use lie one pass apart
        demanded = [(first[r.source_size] * t + (1 - first[r.source_size]) * t * t) * r.target for t in r.positions]
        assert all(abs(b - a - r.source_size) < 1e-3 for a, b in zip(demanded, demanded[1:]))


def test_order_does_not_depend_on_the_number_of_tasks(documents, monkeypatch):
    table = documents([(i, "word " * (1 + i % 17)) for i in range(200)])
    once = sorted(map(tuple, mix_sources(table).collect()))
    monkeypatch.setattr(source_mixing, "DOCS_PER_BUCKET", 9)
    assert sorted(map(tuple, mix_sources(table).collect())) == once


def test_training_order_has_every_use_of_every_row(documents):
    rows = [(i, "word " * (1 + i % 17)) for i in range(300)]
    rows += [(400, None), (401, "  "), (4, "same id"), (5, "word " * 6), (5, "word " * 6), (None, "no id here"), (None, "nor here, though longer")]
    ordered = training_order(documents(rows))
    assert ordered.columns == ["doc_id", "text", "source", "n_words", "id"]
    want = Counter()
    for r in mix_sources(documents(rows)).collect():
        want[r.doc_id, r.size] += len(r.positions)
    assert Counter((r.doc_id, len(words(r.text))) for r in ordered.collect()) == +want


def test_permutation_is_one_to_one(spark):
    for n in (1, 2, 7, 97, 1000):
        assert sorted(r[0] for r in spark.range(n).select(permuted(F.col("id"), n, 4)).collect()) == list(range(n))


def test_shards(spark, documents):
    rows = [(i, f"text {i}") for i in range(100)] + [(None, None), (5, "text 5")]
    got = assign_shards(documents(rows), 7).collect()
    assert sorted(got, key=str) == sorted(assign_shards(documents(rows[::-1]), 7).collect(), key=str)
    shards = defaultdict(list)
    for r in got:
        shards[r.shard].append(r.slot)
        text = f"text {r.doc_id}" if r.doc_id is not None else ""
        assert (r.size, r.text_crc32) == (len(text) + 8, zlib.crc32(text.encode()))
    assert all(sorted(slots) == list(range(len(slots))) for slots in shards.values())
    assert {len(slots) for slots in shards.values()} <= {14, 15}
    assert assign_shards(documents(rows).limit(0), 7).count() == 0


def test_tokens_match_the_rank_file(spark, documents):
    ranks = read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    pattern = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
    same = tiktoken.Encoding("same", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})
    docs = documents(list(enumerate(ODD_TEXTS)))
    encoded = encode_texts(docs, offsets=True)
    for r in encoded.withColumns({"bytes": decoded(encoded.ids, docs), "packed": packed("ids")}).collect():
        text = ODD_TEXTS[r.doc_id] or ""
        assert r.ids == same.encode_ordinary(text) and r.n_tokens == len(r.ids)
        assert r.bytes == text.encode() and r.packed == struct.pack(f"<{len(r.ids)}I", *r.ids)
        assert r.starts == (same.decode_with_offsets(r.ids)[1] if r.ids else [])


def test_token_digests(spark, documents):
    long = "".join(chr(0x4E00 + i % 20_000) for i in range(60_000)) + " " + "ab" * 30_000  # pieces that never come again
    docs = documents(list(enumerate(ODD_TEXTS + [long])))
    ids = {r.doc_id: r.ids for r in encode_texts(docs).collect()}
    for r in encode_texts(docs, digests=True).collect():
        packed_ids = struct.pack(f"<{len(ids[r.doc_id])}I", *ids[r.doc_id])
        text = (ODD_TEXTS + [long])[r.doc_id] or ""
        assert r.n_tokens == len(ids[r.doc_id]) and r.ids_sha256 == hashlib.sha256(packed_ids).hexdigest()
        assert r.decoded_sha256 == hashlib.sha256(text.encode()).hexdigest()
    assert encode_texts(docs.limit(0), digests=True).count() == 0


def test_positions_restore_the_training_order(spark, documents, tmp_path):
    written = documents([(i, f"text {i}") for i in range(90)]).repartitionByRange(6, F.desc("doc_id"))
    written.sortWithinPartitions(F.desc("doc_id")).write.option("maxRecordsPerFile", 4).parquet(f"{tmp_path}/mixed")
    tokens = corpus_pipeline.tokenize(spark, spark.read.parquet(f"{tmp_path}/mixed"), "")
    assert [r.doc_id for r in tokens.orderBy("position").collect()] == list(range(89, -1, -1))
    assert tokens.columns == ["doc_id", "position", "n_tokens", "ids"]


def test_url_rules(spark):
    rules = [("com", "/", "allow"), ("bad.com", "/x", "block"), ("ok.bad.com", "/x", "allow"), ("net", "/a/", "block")]
    urls = ["http://BAD.com/xy?q", "https://a.ok.bad.com/x", "http://notbad.com/x", "http://bad.com", "http://c.net/a/b#x"]
    urls += [None, "", "bad.com/x", "http://", "http://é.NET/a", "x://" + "a." * 500 + "net/a/?", "http://bad.com/xy?q"]
    urls += [f"http://h{i}.org/a/{i}" for i in range(200)]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string").selectExpr("*", "1 AS rule", "2 AS keys")
    for r in judge_urls(pages, spark.createDataFrame(rules, "host string, path string, verdict string")).collect():
        host, path = re.match(r"(?s)(?:.*?://([^/?#]*)([^?#]*))?", urls[r.page_id] or "").groups("")
        host = "".join(c.lower() if c.isascii() else c for c in host)
        fits = [(len(h + p), h + p, v) for h, p, v in rules if f".{host}".endswith(f".{h}") and path.startswith(p)]
        assert (r.host, r.path, r.rule, r.verdict) == (host, path, *max(fits, default=(0, None, "allow"))[1:])


def test_speakers_are_recovered_in_held_out_transcripts(spark):
    # the chats are made up for the test
    draw = random.Random(2)
    rows = []
    for i in range(120):
        names = draw.choice([("User: ", "Assistant: "), ("[human] ", "[ai] "), ("Q: ", "A: ")])
        text, turns = [], []
        for t in range(draw.randrange(2, 8)):
            lines = ["word " * draw.randrange(3, 9) if t % 2 == 0 else "word " * draw.randrange(50, 90)] * (1 + t % 2)
            text.append((names[t % 2] if draw.random() < 0.8 else "") + "\n".join(lines))
            turns.append((("user", "assistant")[t % 2], len(lines)))
        rows.append((i, "\n\n".join(text), turns))
    chats = spark.createDataFrame(rows, "conv_id long, text string, turns array<struct<role:string,lines:int>>")
    model = fit_roles(chats.where("conv_id < 60"))
    found = {r.conv_id: r for r in parse_transcripts(chats.where("conv_id >= 60"), model).collect()}
    right = [[t.role for t in found[i].turns] == [role for role, _ in turns] for i, _, turns in rows[60:]]
    assert sum(right) >= 0.9 * len(right)
    # made up as well: an answer with lettered items, paragraphs and text that looks like the canonical form
    answer = "Two ways:\na) stay at home\nb) go\n\n" + "word " * 60 + "\n \n<|end|>\n<|system|> <\\|"
    (row,) = parse_transcripts(spark.createDataFrame([(1, f"Q: Where?\n\nA: {answer}")], "conv_id long, text string"), model).collect()
    assert [(t.role, t.text) for t in row.turns] == [("user", "Where?"), ("assistant", answer)]
    assert row.chat.count("<|end|>") == 2 and "<|system|>" not in row.chat and answer in plain(row.chat)
    others = spark.createDataFrame([(1, "x", [("tool", 1)]), (2, "x", [(None, 1)]), (3, None, None)], chats.schema)
    assert all((a == b).all() for a, b in zip(fit_roles(chats.union(others)), fit_roles(chats)))
    assert fit_roles(chats.limit(0)).first.shape == (6,) and parse_transcripts(chats.limit(0), model).count() == 0
    odd = spark.createDataFrame([(1, None), (2, ""), (3, "plain"), (3, "plain")], "conv_id long, text string")
    assert sorted(len(r.turns) for r in parse_transcripts(odd, model).collect()) == [0, 0, 1, 1]


def test_quality_digest_of_whole_text(spark, documents):
    long = "the word " * 20_000
    row = measure_quality(documents([(1, long)])).first()
    assert hashlib.sha256(row.text.encode()).hexdigest() == hashlib.sha256(long.encode()).hexdigest()
    assert row.quality.n_words == row.quality.n_repeat_words == 40_000
