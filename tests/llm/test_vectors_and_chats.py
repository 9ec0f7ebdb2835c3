"""Vector operators against brute force, and chat formatting as a round trip."""

from __future__ import annotations

import json

import numpy as np
import pytest
from pyspark.sql import functions as F

from plateline.llm import chat, membership, vector_dedup, vector_search


@pytest.fixture(scope="module")
def vectors(spark):
    rng = np.random.default_rng(3)
    rows = rng.normal(size=(120, 6))
    rows[40:60] = rows[40] + rng.normal(size=(20, 6)) * 0.05
    rows[60:75] = rows[60]
    odd = [None, [0.0] * 6, [1.0, None, 0.0, 0.0, 0.0, 0.0], [float("nan")] * 6, [float("inf")] + [1.0] * 5]
    data = [(i, [float(x) for x in v], "x") for i, v in enumerate(rows)] + [(200 + i, v, "x") for i, v in enumerate(odd)]
    return spark.createDataFrame(data, "vec_id long, embedding array<double>, n string"), rows


@pytest.mark.parametrize("cell_rows", [4096, 16])
def test_links_equal_all_pairs(vectors, monkeypatch, cell_rows):
    monkeypatch.setattr(vector_dedup, "CELL_ROWS", cell_rows)
    df, rows = vectors
    u = rows / np.linalg.norm(rows, axis=1)[:, None]
    linked = (u @ u.T >= 0.9) & ~np.eye(len(u), dtype=bool)
    group = np.arange(len(u))
    for _ in range(len(u)):
        group = np.array([min(group[i], *group[linked[i]]) if linked[i].any() else group[i] for i in range(len(u))])
    found = {r.vec_id: r for r in vector_dedup.near_duplicate_vectors(df).collect()}
    assert len(found) == df.count()
    for i, r in found.items():
        assert (r.n_links, r.component_id) == ((linked[i].sum(), group[i]) if i < 200 else (0, i))
        assert r.kept == (r.component_id == i)


def test_neighbours_equal_brute_force(vectors):
    df, rows = vectors
    found = vector_search.nearest_vectors(df, F.col("vec_id") % 10 == 0).toPandas()
    for q in range(0, 120, 10):
        apart = np.sqrt(((rows - rows[q]) ** 2).sum(1))
        order = [i for i in np.lexsort((np.arange(120), apart)) if i != q][:10]
        assert found[found.query_id == q].sort_values("rank").vec_id.tolist() == order
    assert set(found.query_id) == set(range(0, 120, 10))


def test_hilbert_curve_visits_neighbouring_cells():
    cells = np.stack(np.meshgrid(*[np.arange(8)] * 3), -1).reshape(-1, 3)
    keys = vector_search.hilbert_keys(cells, 3)
    walk = cells[np.argsort(keys)]
    assert sorted(keys) == list(range(512)) and (np.abs(np.diff(walk, axis=0)).sum(1) == 1).all()


def test_layouts_become_the_same_turns(spark):
    # Chat turns made up for the test; some quote the template's own marks.
    texts = ["</s>[INST] hi <|end|>", "<\\|end|> ok <"]
    records = [{"messages": [{"role": "user", "content": texts[0]}, {"role": "assistant", "content": texts[1]}]},
               {"conversations": [{"from": "human", "value": texts[0]}, {"from": "gpt", "value": texts[1]}]},
               {"prompt": texts[0], "response": texts[1]}, {"instruction": texts[0], "input": "", "output": texts[1]}]
    rows = [json.dumps(r) for r in records] + ["no json", None, '{"other": 1}', '{"messages": []}']
    df = chat.format_turns(chat.canonical_turns(spark.createDataFrame(list(enumerate(rows)), "id int, record string")))
    found = df.withColumn("back", chat.read_turns(F.col("formatted"))).orderBy("id").collect()
    for r in found[:4]:
        assert [tuple(t) for t in r.back] == [("user", texts[0]), ("assistant", texts[1])]
        (start, length), = r.loss_spans
        assert r.formatted[start:start + length].replace("<\\\\|", "<\\|") == texts[1]
    assert [r.turns for r in found[4:]] == [None, None, None, found[7].turns]


def test_ties_go_to_the_smallest_ids_however_many_there_are(spark):
    # All pairs of unit vectors along the axes are equally far apart.
    rows = [(i, [float(i == k) for k in range(1, 65)]) for i in range(1, 65)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>").repartition(3)
    found = vector_search.nearest_vectors(df, F.col("vec_id").isin(3, 64)).collect()
    ids = {q: [r.vec_id for r in sorted(found, key=lambda r: r["rank"]) if r.query_id == q] for q in (3, 64)}
    assert ids == {3: [1, 2, 4, 5, 6, 7, 8, 9, 10, 11], 64: list(range(1, 11))}


def test_membership_never_misses_a_key(spark):
    keys = spark.createDataFrame([(i * 7,) for i in range(3000)] + [(None,)], "k long")
    rows = spark.createDataFrame([(i,) for i in range(21000)] + [(None,)], "v long")
    found = {r.v for r in rows.filter(membership.may_be_in(keys, "k")(F.col("v"))).collect()}
    assert {None, *range(0, 21000, 7)} <= found and len(found) < 3100
    assert rows.filter(membership.may_be_in(keys.limit(0), "k")(F.col("v"))).count() == 0
