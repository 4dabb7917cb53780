"""The cleaning pipeline on a small made-up corpus."""

from __future__ import annotations

import numpy as np

import corpus_pipeline


def test_each_stage_removes_what_it_should(spark, scratch_dir):
    # Words, insults ("grumb..."), junk and copies are made up for the test.
    rng = np.random.default_rng(0)
    words = [f"{a}{b}" for a in ("lor", "pas", "mik", "tel", "von", "rad") for b in ("um", "eta", "isk", "on", "ara", "ul")]
    text = lambda *more: " ".join([*rng.choice(words, 120), *more])
    clean = [(i, text()) for i in range(600)]
    toxic = [(1000 + i, text("grumble", "grumbig")) for i in range(200)]
    junk = [(2000 + i, "#$%& " * 60 + str(i)) for i in range(3)]
    copies = [(3000, clean[5][1].replace(" ", "\n")), (3001, clean[6][1] + " "), (3002, clean[7][1].upper())]
    rows = [(i, t, "xx", "s", len(t)) for i, t in clean + toxic + junk + copies] + [(None, None, None, None, None)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{scratch_dir}/documents.parquet")
    marks = [(i, 1, 0) for i, _ in clean[:400]] + [(i, 1, 1) for i, _ in toxic[:150]]
    spark.createDataFrame(marks, "doc_id long, quality int, toxic int").write.parquet(f"{scratch_dir}/labels.parquet")
    pieces = corpus_pipeline.run(spark, scratch_dir).collect()
    kept = {r.doc_id for r in pieces}
    assert None in kept and not kept & {i for i, _ in junk}
    assert len(kept & {i for i, _ in toxic}) <= 5 and len(kept & {i for i, _ in clean}) >= 590
    assert all(len(kept & pair) == 1 for pair in ({5, 3000}, {6, 3001}, {7, 3002}))
    by_sequence = {}
    for r in pieces:
        by_sequence.setdefault(r.sequence_id, []).append((r.offset, r.length))
    assert all(sum(n for _, n in own) <= 1024 for own in by_sequence.values())
