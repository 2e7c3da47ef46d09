import os
import zlib

import numpy as np

from keytime.llm import quality


def test_held_out_accuracy(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    labels = {r.doc_id: r.quality for r in spark.read.parquet(f"{folder}/labels.parquet").collect()}
    rows = quality.document_quality(spark, folder).collect()
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 5 == 0) for r in rows)
    held = [(labels[r.doc_id], r.predicted, r.score) for r in rows if r.held_out and r.doc_id in labels]
    good, bad = [x for x in held if x[0] == 1], [x for x in held if x[0] == 0]
    auc = np.mean([[g[2] > b[2] for b in bad] for g in good])
    kept, dropped = np.mean([x[1] == 1 for x in good]), np.mean([x[1] == 0 for x in bad])
    print(f"auc {auc:.4f}, good kept {kept:.4f}, bad dropped {dropped:.4f}")
    assert auc > 0.98 and kept > 0.98 and dropped > 0.85


def test_odd_rows(spark, corpus):
    folder = corpus(documents=[(None, None), (1, ""), (1, ""), (2, "a a a"), (3, "é" * 90_000)], labels=[(1, 1, 0), (1, 1, 0), (2, 0, 0), (None, 1, 1), (3, None, None)])
    rows = quality.document_quality(spark, folder).collect()
    assert len(rows) == 5 and all(0 <= r.score <= 1 for r in rows)
    assert [r.score for r in quality.document_quality(spark, corpus(documents=[(1, "x")])).collect()] == [0.5]
    assert quality.document_quality(spark, corpus()).count() == 0
