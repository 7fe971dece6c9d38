"""Laws of the seeded splits on small built tables (with repeated rows)."""

from collections import Counter, defaultdict

from lamina.operators import splits


def test_kfold_random_laws(spark):
    # repeated rows must not change the split
    ids = spark.createDataFrame([(i,) for i in range(23)] + [(3,), (3,)], "case_id BIGINT")
    out = splits.kfold_random(ids, "case_id", 5).collect()
    val = Counter(r["case_id"] for r in out if r["role"] == "val")
    assert set(val) == set(range(23)) and set(val.values()) == {1}
    sizes = Counter(r["fold"] for r in out if r["role"] == "val")
    assert max(sizes.values()) - min(sizes.values()) <= 1
    assert len(out) == 23 * 5
    stored = spark.createDataFrame([(0, 1, "val"), (1, 1, "train")], "fold INT, case_id BIGINT, role STRING")
    assert splits.kfold_random(ids, "case_id", 2, stored=stored).count() == 2


def test_group_kfold_keeps_patients_together(spark):
    rows = [(c, f"p{c % 7}") for c in range(30)]
    items = spark.createDataFrame(rows + rows[:3], "case_id BIGINT, patient STRING")
    out = splits.group_kfold(items, "case_id", "patient", 5).collect()
    val_fold = {r["case_id"]: r["fold"] for r in out if r["role"] == "val"}
    assert len(val_fold) == 30 and len(out) == 150
    by_patient = defaultdict(set)
    for c, p in rows:
        by_patient[p].add(val_fold[c])
    assert all(len(f) == 1 for f in by_patient.values())
    per_fold = Counter(next(iter(f)) for f in by_patient.values())
    assert max(per_fold.values()) - min(per_fold.values()) <= 1


def test_holdout_exact_share(spark):
    ids = spark.createDataFrame([(i,) for i in range(17)], "case_id BIGINT")
    out = splits.holdout(ids, "case_id", 0.7).collect()
    assert len(out) == 17 and sum(r["split"] == "train" for r in out) == int(0.7 * 17)


def test_stratified_holdout_every_stratum(spark):
    rows = [(f"a{i}", "Head") for i in range(9)] + [(f"b{i}", "Arm") for i in range(2)] + [("c0", "Leg")]
    items = spark.createDataFrame(rows, "pid STRING, stratum STRING")
    out = splits.stratified_holdout(items, "pid", "stratum", 0.25).collect()
    test = Counter(r["stratum"] for r in out if r["split"] == "test")
    assert test["Arm"] == 1 and test["Leg"] == 0
    assert abs(test["Head"] - 0.25 * 9) <= 1
    assert len(out) == 12


def test_device_splits_keep_patients_apart(spark):
    import random
    from lamina.operators.splits import cross_domain_splits
    draw = random.Random(2)
    patients = {f"p{i}": (draw.choice(["Scanner A", "scanner-a", "B", None]), draw.randint(1, 9)) for i in range(80)}
    rows = [(1000 * i + k, p, device) for i, (p, (device, n)) in enumerate(patients.items()) for k in range(n)]
    # Invented: two patients seen on both devices, one written differently, and a case without a patient.
    rows += [(900_000, "P3 ", "B"), (900_001, "p3", "Scanner A"), (900_002, "p5", "B"), (900_003, "p5", "scanner a"), (900_004, None, "B"), (900_004, None, "B")]
    patient_of = {c: (p or f"case {c}").strip().upper() for c, p, _ in rows}
    device_of = {c: "".join(ch for ch in (d or "unknown").lower() if ch.isalnum()) for c, _, d in rows}
    found = {}
    for r in cross_domain_splits(spark.createDataFrame(rows, "case_id long, patient string, device string")).collect():
        assert r["case_id"] not in found.setdefault(r["split_name"], {})
        found[r["split_name"]][r["case_id"]] = r["role"]
    assert set(found) == {"holdout_scannera", "holdout_b", "mixed"}
    for name, roles in found.items():
        side = lambda role: {patient_of[c] for c in roles if roles[c] == role}
        assert not side("train") & side("val")
        if name != "mixed":
            assert {c for c in roles if roles[c] == "val"} == {c for c in device_of if f"holdout_{device_of[c]}" == name}
    mixed = found["mixed"]
    assert set(mixed) == set(device_of)
    for device in ("scannera", "b", "unknown"):
        counts = [sum(mixed[c] == role and device_of[c] == device for c in mixed) for role in ("train", "val")]
        assert abs(counts[0] - counts[1]) <= 9 + 4, (device, counts)
