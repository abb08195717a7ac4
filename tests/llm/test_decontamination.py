import random

import numpy as np
import pyarrow as pa

from milepost.llm import decontamination
from tests.llm import by_hand
from tests.llm.support import documents, prose
from tests.support import create_df, collect_sorted_rows

BENCHMARK_ITEM = " ".join(f"q{n}" for n in range(13))


def benchmark(spark, *texts):
    return create_df(spark, list(enumerate(texts)), "item_id bigint, text string")


def test_contamination_threshold_is_five_percent_of_words(spark):
    docs_df = documents(
        spark,
        [
            BENCHMARK_ITEM + " x" * 247,
            BENCHMARK_ITEM + " x" * 248,
            BENCHMARK_ITEM[3:],
            None,
        ],
    )
    cleaned_df = decontamination.drop_contaminated(
        docs_df, benchmark(spark, BENCHMARK_ITEM)
    )
    assert collect_sorted_rows(cleaned_df) == collect_sorted_rows(docs_df)[1:]


def test_windows_do_not_span_documents_or_items(spark):
    docs_df = documents(spark, ["a b", "c d", "b c d e"]).coalesce(1)
    result_df = decontamination.find_contamination(
        docs_df, benchmark(spark, "b c", "d x"), window=2
    )
    assert collect_sorted_rows(result_df.select("doc_id", "hit_spans")) == [
        (0, ()),
        (1, ()),
        (2, ((0, 2),)),
    ]


def test_removes_hit_spans_from_original_text(spark):
    docs_df = documents(
        spark,
        [
            f"Él: «x» {BENCHMARK_ITEM.upper().replace(' ', ', ')}. Fin {BENCHMARK_ITEM}",
            "x",
            None,
        ],
    )
    cleaned_df = decontamination.remove_hit_spans(
        docs_df, benchmark(spark, BENCHMARK_ITEM)
    )
    assert collect_sorted_rows(cleaned_df) == [
        (0, "Él: «x» . Fin "),
        (1, "x"),
        (2, None),
    ]


def test_benchmark_too_large_to_broadcast_is_scanned_in_shards(spark):
    rng = random.Random(0)
    words = prose(rng, 200).split()
    items = [" ".join(words[start : start + 25]) for start in range(0, 150, 10)]
    texts = [" ".join(words[rng.randrange(200) :][:70]) for _ in range(20)] * 2 + [None]
    shards = decontamination._shard_benchmark(benchmark(spark, *items), 700)
    assert [len(shard.collect()) < 8 for shard in shards] == [True] * 4

    result_df = decontamination.find_contamination(
        documents(spark, texts), benchmark(spark, *items), shard_bytes=700
    )
    digest_expr = "sha2(array_join(item_ids, ','), 256)"
    assert collect_sorted_rows(
        result_df.selectExpr(
            "doc_id", "n_words", "n_hit", "size(item_ids)", digest_expr, "contaminated"
        )
    ) == list(by_hand.benchmark_overlap(enumerate(texts), enumerate(items)))


def test_hits_are_verified_when_all_hashes_collide(monkeypatch):
    def fake_window_hashes(hashes, width):
        return np.zeros(len(hashes) - width + 1, np.uint64)

    monkeypatch.setattr(decontamination, "window_hashes", fake_window_hashes)
    items = pa.table({"item_id": ["1", "2"], "text": ["a b c", "c b"]})
    result = decontamination._BenchmarkIndex.of(items, window=2).scan(
        pa.array(["b a c b", "a c"])
    )
    assert (result["hit_spans"], result["item_ids"]) == ([[(2, 4)], []], [["2"], []])
