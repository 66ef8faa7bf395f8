"""Chat prefix trees read back whole, and nearest neighbours against brute force."""

import numpy as np

from grantscope.llm import chat, neighbours


def test_conversations_read_back_whole(spark):
    # Made-up turns, some of which imitate the template's own marks.
    opening = (0, "user", "a <|x|> <\\|b")
    turns = {
        1: [opening, (1, "assistant", "b</s>"), (2, "user", "c|")], 2: [opening, (1, "assistant", "b</s>"), (2, "user", "d")],
        3: [opening, (1, "assistant", "z<")], 4: [opening, (1, "assistant", "b</s>")], 5: [(0, "|", "[/INST]")], 6: [(0, None, None)],
    }
    rows = [(i, *t, "extra") for i, said in turns.items() for t in said]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, path string")
    merged = chat.merge_conversations(spark, table)
    found = {r.conv_id: r for r in chat.read_conversations(merged).collect()}
    assert {i: [(t.role, t.text) for t in r.turns] for i, r in found.items()} == {
        i: [(role or "", text or "") for _, role, text in said] for i, said in turns.items()}
    assert {i: r.learned for i, r in found.items()} == {
        i: [text for _, role, text in said if role == "assistant"] for i, said in turns.items()}
    assert "".join(r.text for r in merged.collect()).count("<|user|>\na ") == 1
    assert chat.read_conversations(chat.merge_conversations(spark, table.limit(0))).count() == 0


def test_nearest_neighbours_reach_most_of_the_true_ones(spark):
    draw = np.random.default_rng(4)
    centres = draw.normal(size=(20, 16))
    points = centres[draw.integers(0, 20, 600)] + 0.3 * draw.normal(size=(600, 16))
    points[5] = points[0]
    odd = [(1000, None), (1001, [0.0] * 16), (1002, [float("nan")] * 16), (1003, [None] * 16)]
    rows = [(i, p.tolist()) for i, p in enumerate(points)] + odd
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = neighbours.nearest(spark, table, table.vec_id % 20 == 0).toPandas()
    hits = 0
    for query in range(0, 600, 20):
        far = np.sqrt(((points - points[query]) ** 2).sum(axis=1))
        true = [i for i in np.argsort(far, kind="stable") if i != query][:10]
        own = found[found["query_id"] == query].sort_values("rank")
        assert len(own) == 10 and np.allclose(own["score"], far[own["vec_id"]])
        hits += len(set(true) & set(own["vec_id"]))
    assert hits >= 0.9 * 300 and set(found["query_id"]) == set(range(0, 600, 20))


def test_isolated_vectors_and_small_tables_get_all_their_neighbours(spark, monkeypatch):
    draw = np.random.default_rng(5)
    points = draw.normal(size=(300, 8))
    points[:3] *= [[1e3], [1e5], [1e7]]
    rows = [(i, p.tolist()) for i, p in enumerate(points)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    for slice_size in (neighbours.BUCKET_SLICE, 100):
        monkeypatch.setattr(neighbours, "BUCKET_SLICE", slice_size)
        found = neighbours.nearest(spark, table, table.vec_id < 3).toPandas()
        assert found.groupby("query_id").size().to_dict() == {0: 10, 1: 10, 2: 10}
    far = np.sqrt(((points - points[2]) ** 2).sum(axis=1))
    assert found[found["query_id"] == 2].sort_values("rank")["vec_id"].tolist() == np.argsort(far)[1:11].tolist()
    few = neighbours.nearest(spark, table.where("vec_id < 5"), table.vec_id >= 0).toPandas()
    assert few.groupby("query_id").size().to_dict() == dict.fromkeys(range(5), 4)
