"""The stages in turn over made-up documents, with odd rows and columns named as the stages' own."""

from corpus_rows import changed, prose

import corpus_pipeline

CLASHING = ["passages", "document", "copies", "_copy", "_copies", "key", "component_id", "kept", "taken", "size", "score"]


def test_stages(spark, workdir):
    shared = prose(900, 70)
    texts = [prose(i, 80 + i) for i in range(60)]
    junk = ["".join("$#%!? 0123;"[(i * j) % 11] for j in range(1, 300)) for i in range(1, 41)]
    texts += [texts[3], texts[3], changed(texts[50], 100), prose(901, 60) + "\n" + shared, prose(902, 60) + "\n" + shared,
              shared, None, "", " \n\n\t ", *junk]
    rows = [(i, t, "en", None if i % 5 == 0 else f"s{i % 3}", len(t or ""), *["x"] * len(CLASHING)) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, ", ".join(
        ["doc_id long, text string, lang string, source string, n_chars long", *[f"{c} string" for c in CLASHING]]))
    docs.repartition(3).write.parquet(f"{workdir}/documents.parquet")
    labels = [(i, 1 if i < 40 else 0, 0) for i in [*range(40), *range(69, 95)]]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{workdir}/labels.parquet")

    docs, kept = spark.read.parquet(f"{workdir}/documents.parquet"), {}
    for i, (name, stage) in enumerate(corpus_pipeline.STAGES):
        found = stage(spark, docs, workdir)
        if i < 4:
            assert found.columns == docs.columns
        found.write.parquet(f"{workdir}/stage-{i}")
        docs = spark.read.parquet(f"{workdir}/stage-{i}")
        kept[name] = {r.doc_id: r for r in docs.collect()}
    good, single, cut, mixed, pieces = kept.values()
    assert set(range(66)) <= set(good) and not set(range(69, len(texts))) & set(good)
    assert set(good) - set(single) == {60, 61, 62}
    assert cut[63].text == texts[63] and cut[64].text.strip() == prose(902, 60) and not {65, 66, 67, 68} & set(cut)
    assert all(r.n_chars == len(r.text) for r in cut.values())
    assert set(pieces) == set(mixed) <= set(cut) and all(r.restored and r.n_tokens for r in pieces.values())
    assert corpus_pipeline.run(spark, workdir).count() == docs.count() >= len(mixed)
