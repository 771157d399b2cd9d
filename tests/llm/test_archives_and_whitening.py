import hashlib
from collections import defaultdict

import numpy as np
import pytest
import zstandard
from pyspark.sql import functions as F

from pipecleaner.llm.warc_bundles import fetch_records, read_archive, write_archive
from pipecleaner.llm.whitening import fit_whitening, whiten

PAGES = "page_id long, url string, html string, id string, digest int"


def test_archive_round_trip(spark, tmp_path):
    # made-up pages: shared bodies above and below the size from which they are stored once
    long, edge = "\r\n\r\nWARC/1.1 é" * 100, "b" * 1000
    bodies = [long, long, "short", "short", None, "", edge, edge, edge, "b" * 999, "b" * 999, "z" * 3_000_000]
    rows = [(i, None if i == 3 else f"http://a.example/\n{i} é", body, "x", 1) for i, body in enumerate(bodies)]
    rows += [(None, "http://a.example/", edge, "x", 1), (1, "http://again.example/", long, "x", 1)]
    pages = spark.createDataFrame(rows, PAGES)
    index = write_archive(pages, str(tmp_path / "a"), frame_bytes=3000, bundle_bytes=2000)
    records = read_archive(spark, str(tmp_path / "a")).collect()
    assert len(records) == len(rows) == index.count()

    largest = defaultdict(int)
    for page, _, body, *_ in rows:
        largest[body] = max(largest[body], page or 0)
    expected = []
    for page, url, body, *_ in rows:
        data = (body or "").encode()
        refers = len(data) >= 1000 and page is not None and page != largest[body]
        expected.append((
            f"urn:page:{'' if page is None else page}", "revisit" if refers else "response",
            url and url.replace("\n", "%20").replace(" ", "%20"), f"urn:page:{largest[body]}" if refers else None,
            hashlib.sha1(data).hexdigest(), len(data), None if refers else data,
        ))
    key = lambda record: tuple(map(str, record))
    assert sorted(map(tuple, records), key=key) == sorted(expected, key=key)

    some = fetch_records(index.where("record_id IN ('urn:page:0', 'urn:page:8')"), str(tmp_path / "a")).collect()
    assert {(r.record_id, r.record_type) for r in some} == {("urn:page:0", "revisit"), ("urn:page:8", "response")}
    # any Zstandard reader sees one stream of WARC records
    with open(tmp_path / "a" / index.first().file, "rb") as bundle:
        assert zstandard.ZstdDecompressor().stream_reader(bundle, read_across_frames=True).read().startswith(b"WARC/1.1\r\n")


def test_archive_of_no_pages(spark, tmp_path):
    write_archive(spark.createDataFrame([], PAGES), str(tmp_path / "a"))
    assert read_archive(spark, str(tmp_path / "a")).count() == 0


VECTORS = "vec_id long, embedding array<float>, id string, component int"


@pytest.mark.parametrize("scale", [1.0, 1e7])
def test_whitening_matches_a_whole_matrix(spark, scale):
    base = np.random.default_rng(5).normal(size=(300, 6)).astype(np.float32)
    data = base @ np.diag([5, 4, 3, 2, 1, 0]).astype(np.float32) * np.float32(scale)
    rows = [(i // 2, [float(c) for c in row], "x", 1) for i, row in enumerate(data)]
    odd = [(900, None, "x", 1), (901, [1.0] * 5 + [None], "x", 1), (902, [float("nan")] * 6, "x", 1),
           (903, [float("inf")] * 6, "x", 1), (904, [], "x", 1), (905, [1.0] * 7, "x", 1)]
    vectors = spark.createDataFrame(rows + odd, VECTORS)
    model = fit_whitening(vectors, most=4)
    x = np.floor(64 * data.astype(float)).astype(np.int64) + 1_000_000
    centred = x - x.mean(axis=0)
    covariance = centred.T @ centred / len(x)
    assert np.allclose(model.covariance, covariance, rtol=1e-10, atol=1e-9 * scale**2)
    assert np.allclose(model.values, np.linalg.eigvalsh(covariance)[::-1][:4], rtol=1e-9)

    found = whiten(vectors, model).collect()
    assert len(found) == 300 * 4
    values = defaultdict(list)
    for row in found:
        values[row.component].append(row.whitened)
    measured = np.cov([values[c] for c in (1, 2, 3, 4)], bias=True)
    assert np.abs(measured - np.eye(4)).max() < 1e-9 and found[0].identity_error < 1e-9
    total = [int(t) for t in x.sum(axis=0)]
    exact = [sum((300 * int(v) - t) ** 2 for v, t in zip(row, total)) for row in x]
    expected = sorted((i // 2, d if d < 2**63 else None) for i, d in enumerate(exact))
    assert sorted({(r.vec_id, r.deviation) for r in found}, key=str) == sorted(set(expected), key=str)


def test_whitening_without_variance_or_rows(spark):
    for rows in ([], [(1, None, "x", 1)], [(1, [1.0, 2.0], "x", 1)] * 3):
        vectors = spark.createDataFrame(rows, VECTORS)
        assert whiten(vectors, fit_whitening(vectors)).where(F.col("component") > 0).count() == 0
