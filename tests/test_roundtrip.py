"""An export that many tasks have written in pieces is read as one file."""

from pipecleaner.plans.roundtrip_jobs import read_rendered_documents


def test_pieces_are_one_file(spark, tmp_path):
    # made-up texts whose newlines break records, also between pieces
    texts = {i: f"first {i}\nsecond line\n" + "more words " * (i % 50) + "end" for i in range(100)}
    lines = ["doc_id|lang|source|text|"] + "\n".join(f"{i}|en|web|{text}|" for i, text in texts.items()).split("\n")
    rows = spark.createDataFrame(list(enumerate(lines)), "place int, value string").repartitionByRange(7, "place")
    rows.sortWithinPartitions("place").select("value").write.text(f"{tmp_path}/Documents.csv")
    found = read_rendered_documents(spark, f"{tmp_path}/Documents.csv", split_bytes=2_000)
    # a record's lines are joined as they are, without the newline between them
    assert dict(map(tuple, found.collect())) == {i: text.replace("\n", "") for i, text in texts.items()}
