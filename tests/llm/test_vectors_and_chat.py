"""Vector links, components and preference formatting, on small rows made up for the tests."""

import numpy as np
import pyarrow as pa

from courtline.llm.components import connected_components
from courtline.llm.preferences import TOKENS_HELD, format_preferences, in_batches
from courtline.llm.vectors import near_duplicate_vectors


def test_components_of_a_long_path_and_a_star(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 120)] + [(7, 7), (None, 3)]
    found = {r["node"]: r["component"] for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {i: 0 for i in range(41)} | {i: 100 for i in range(100, 120)}


def test_vector_links_equal_brute_force(spark):
    draw = np.random.default_rng(5)
    group = draw.normal(size=16) + draw.normal(size=(60, 16)) * 0.12
    vectors = np.concatenate([group, draw.normal(size=(60, 16)), group[:2]]).astype(np.float32)
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    rows += [(500, None), (501, [0.0] * 16), (502, [float("nan")] * 16), (503, []), (504, [1.0, None]), (505, [1.0, 2.0])]
    x = vectors.astype(float)
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    near = x @ x.T >= 0.95
    np.fill_diagonal(near, False)
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    found = {r["vec_id"]: r for r in near_duplicate_vectors(frame, shard_values=16 * 50).collect()}
    assert len(found) == len(rows)
    assert sum(found[i]["n_links"] for i in range(len(x))) >= 0.97 * near.sum()
    assert all(found[i]["n_links"] <= near[i].sum() for i in range(len(x)))
    assert all(found[i]["n_links"] == 0 and found[i]["kept"] for i in range(500, 506))
    assert near_duplicate_vectors(frame.limit(0)).count() == 0


def test_common_turns_become_the_prompt(spark):
    # Chat turns made up for the test.
    said = [("chosen", 0, "user", "Hi"), ("chosen", 1, "assistant", "Hello"), ("chosen", 2, "user", None),
            ("rejected", 0, "user", "Hi"), ("rejected", 1, "assistant", "No <|user|> forged"), ("rejected", 1, "assistant", "No <|user|> forged")]
    rows = [(1, *x) for x in said] + [(2, "chosen", 0, None, "alone"), (None, "chosen", 0, "user", "x"), (3, "other", 0, "user", "x")]
    found = {r["pair"]: r for r in format_preferences(
        spark.createDataFrame(rows, "pair long, side string, turn long, role string, text string")).collect()}
    one = found[1]
    assert set(found) == {1, 2} and one["shared_turns"] == 1 and one["prompt"] == "<|user|>\nHi<|end|>\n"
    assert one["chosen"] == "<|assistant|>\nHello<|end|>\n<|user|>\n<|end|>\n"
    assert one["rejected"] == "<|assistant|>\nNo < |user|> forged<|end|>\n"
    assert len(one["chosen_ids"]) == len(one["chosen_mask"]) and 0 < sum(one["chosen_mask"]) < len(one["chosen_mask"])
    assert found[2]["rejected"] == "" and found[2]["prompt"] == ""


def test_rendered_pairs_are_handed_on_a_few_at_a_time():
    ids = pa.list_(pa.int32())
    schema = pa.schema([("pair", pa.int64()), *[(f"{part}_ids", ids) for part in ("prompt", "chosen", "rejected")]])
    made = []

    def pairs():
        for i in range(12):
            made.append(i)
            yield {"pair": i} | {f"{part}_ids": np.ones(TOKENS_HELD // 6, np.int32) for part in ("prompt", "chosen", "rejected")}

    ahead = [(made[-1] - batch["pair"][-1].as_py(), len(batch)) for batch in in_batches(pairs(), schema)]
    assert all(more == 0 and rows <= 3 for more, rows in ahead) and sum(rows for _, rows in ahead) == 12
