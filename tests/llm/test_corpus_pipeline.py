"""The whole pipeline on a few texts, each of which one stage has to change."""

from __future__ import annotations

import numpy as np
import pytest

from rankfold.llm import byte_bpe

corpus_pipeline = pytest.importorskip("corpus_pipeline", exc_type=ModuleNotFoundError)


def test_each_stage_takes_effect(spark, scratch_dir):
    rng = np.random.default_rng(4)
    prose = lambda n: " ".join("".join(rng.choice(list("aeinrst"), 5)) for _ in range(n))
    copy, item = prose(80), prose(12)
    # The credential here is made up for the test.
    texts = [copy, copy, prose(60) + " password=0123456789", prose(60) + " " + item, prose(5), None]
    rows = [(i, t, "en", "s", len(t or "")) for i, t in enumerate(texts)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{scratch_dir}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{scratch_dir}/benchmark.parquet")
    got = {r["doc_id"]: r for r in corpus_pipeline.run(spark, scratch_dir).collect()}
    assert sorted(got) == [0, 2, 3]
    codec = byte_bpe.codec(byte_bpe.share_vocabulary(spark).value)
    text = {i: codec.decode(*(np.frombuffer(r[c], "<u4") for c in ("ids", "offsets"))).decode() for i, r in got.items()}
    assert text == {0: copy, 2: texts[2].replace("password=0123456789", "[SECRET]"), 3: texts[3].replace(item, "")}
