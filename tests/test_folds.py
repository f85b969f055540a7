from collections import Counter

from pyspark.sql import functions as F

from lexiflow.operators import folds as FO


def _docs(spark):
    sizes = {"alpha": 30, "beta": 7, "ham radio": 2}
    rows = [(f"{c}/{c[:2]}{i % 4}_{i}.txt", c, f"{c[:2]}{i % 4}_{i}.txt") for c, n in sizes.items() for i in range(n)]
    return spark.createDataFrame(rows, "path string, label_name string, file_name string")


def test_stratified_folds_laws(spark):
    out = FO.stratified_folds(_docs(spark), k=3, seed="0").collect()
    assert len(out) == 39 and len({r["path"] for r in out}) == 39
    total = Counter(r["fold"] for r in out)
    assert max(total.values()) - min(total.values()) <= 1
    for c in ("alpha", "beta"):
        per = Counter(r["fold"] for r in out if r["label_name"] == c)
        assert max(per.values()) - min(per.values()) <= 1


def test_stratified_matches_rule(spark):
    import hashlib
    docs = _docs(spark)
    got = {r["path"]: r["fold"] for r in FO.stratified_folds(docs, k=3, seed="s").collect()}
    rows = sorted(docs.collect(), key=lambda r: r["label_name"].encode())
    offset, expected = 0, {}
    for c in sorted({r["label_name"] for r in rows}, key=str.encode):
        members = sorted((r["path"] for r in rows if r["label_name"] == c),
                         key=lambda p: (hashlib.md5(f"s:{p}".encode()).hexdigest(), p))
        for r, p in enumerate(members):
            expected[p] = (offset + r) % 3
        offset += len(members)
    assert got == expected


def test_group_folds_keep_groups_together(spark):
    out = FO.group_folds(_docs(spark), FO.author_group(F.col("file_name")), 3).collect()
    by_group = {}
    for r in out:
        by_group.setdefault(r["group"], set()).add(r["fold"])
    assert all(len(v) == 1 for v in by_group.values())
    loo = FO.group_folds(_docs(spark), FO.author_group(F.col("file_name")), None, "leave_one_out").collect()
    assert len({r["fold"] for r in loo}) == len({r["group"] for r in loo})


def test_split_fold_partitions(spark):
    folded = FO.stratified_folds(_docs(spark), k=3)
    roles = FO.split_fold(folded, 3).collect()
    assert len(roles) == 39 * 3
    tests = Counter(r["path"] for r in roles if r["role"] == "test")
    assert set(tests.values()) == {1}


def test_class_weights_sum(spark):
    w = FO.class_weights(_docs(spark), True).collect()
    assert abs(sum(r["n_docs"] * r["weight"] for r in w) - 39) < 1e-9
