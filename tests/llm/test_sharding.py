from reviewflow.llm import sharding
from reviewflow.llm.running import running_totals


def test_slots_are_gapless_and_weights_hold(spark):
    docs = spark.range(6_000).selectExpr("id AS doc_id")
    placed = sharding.place_documents(docs, [1.0, 2.0, 3.0]).select("shard", "slot").collect()
    slots = [sorted(r["slot"] for r in placed if r["shard"] == shard) for shard in range(3)]
    assert all(found == list(range(len(found))) for found in slots)
    assert [round(len(found) / 1_000) for found in slots] == [1, 2, 3]


def test_one_more_shard_takes_rows_only_into_itself(spark):
    keys = spark.range(3_000).select(
        sharding.shard_of("id", [1.0] * 6).alias("before"), sharding.shard_of("id", [1.0] * 7).alias("after")
    )
    moved = keys.where("before != after").collect()
    assert {r["after"] for r in moved} == {6}
    assert len(moved) / 3_000 < 0.2


def test_written_shards_hold_every_document(spark, tmp_path):
    docs = spark.range(500).selectExpr("id AS doc_id", "'x' AS shard")
    written = sharding.write_shards(docs, [1.0] * 4, str(tmp_path / "shards"))
    assert sorted(r[0] for r in written.select("doc.doc_id").collect()) == list(range(500))


def test_documents_are_moved_once_to_get_their_slots(spark, capsys):
    sharding.place_documents(spark.range(50).selectExpr("id AS doc_id", "'x' AS text"), [1.0] * 4).explain()
    plan = capsys.readouterr().out
    assert "Window" in plan
    assert "Join" not in plan  # it would move them again


def test_running_totals_go_on_from_slice_to_slice(spark, monkeypatch):
    monkeypatch.setattr("reviewflow.llm.running.ROWS_PER_CHUNK", 10)
    rows = spark.range(100).selectExpr("nullif(id % 3, 0) AS part", "id / 100 AS position", "id AS amount")
    found = running_totals(rows, ["part"], "position", "amount", "total")
    assert found.columns == ["part", "position", "amount", "total"]
    expected = [(i % 3 or None, i / 100, i, sum(range(i % 3, i + 1, 3))) for i in range(100)]
    assert sorted(map(tuple, found.collect()), key=lambda row: row[2]) == expected
