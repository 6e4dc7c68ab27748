"""The Merkle manifest against a plain recursive build. All texts are made up."""

import hashlib
import zlib

import pytest

from shillscope.llm import manifest


def digest(*parts) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(row) -> str:
    return digest(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in row])


def plain_tree(level: list) -> tuple:
    """The top digest, and per lowest node its steps to the top: (left siblings, right siblings)."""
    paths, where = [[] for _ in level], list(range(len(level)))
    while len(level) > 1:
        runs = [level[i : i + 3] for i in range(0, len(level), 3)]
        for path, i in zip(paths, where):
            run = runs[i // 3]
            path.append((run[: i % 3], run[i % 3 + 1 :]))
        level, where = [digest(*run) for run in runs], [i // 3 for i in where]
    return level[0], paths


def plain_manifest(rows: list) -> list:
    groups = {}
    for row in rows:
        groups.setdefault((row[1] is not None, (row[1] or "").encode()), []).append(row)
    keys = sorted(groups)
    for rows_of in groups.values():
        rows_of.sort(key=lambda r: (r[0], leaf(r)))
    trees = [plain_tree([leaf(r) for r in groups[k]]) for k in keys]
    root, above = plain_tree([t[0] for t in trees])
    out = []
    for key, (subroot, paths), rest in zip(keys, trees, above):
        for row, path in zip(groups[key], paths):
            text = row[4]
            if text is not None and zlib.crc32(str(row[0]).encode()) % 2 == 0:
                text = text.replace("\n", "")
            found = leaf((*row[:4], text))
            for left, right in path + rest:
                found = digest(*left, found, *right)
            proof = digest(*[s for left, right in path + rest for s in left + right])
            out.append((row[0], leaf(row), subroot, root, proof, found, found == root))
    return sorted(out)


SCHEMA = "doc_id long, source string, lang string, n_chars long, text string"


def report(spark, rows) -> list:
    frame = spark.createDataFrame([(*r, 1, "x") for r in rows], SCHEMA + ", tree int, proof string").repartition(3)
    return sorted(tuple(r) for r in manifest.manifest_report(frame).collect())


ODD = [(1, None, None, None, None), (2, "", "en", 0, ""), (3, "é", "de", 4, "é\nß\n"), (3, "é", "de", 4, "é\nß\n"), (4, "z", "en", 3, "a\nb"), (5, "z", None, 3, "a b")]


@pytest.mark.parametrize("levels", [1, 7])
def test_manifest_equals_a_plain_build(spark, monkeypatch, levels):
    monkeypatch.setattr(manifest, "HEIGHT", levels)
    monkeypatch.setattr(manifest, "STRETCH", 3**levels)
    rows = ODD + [(10 + i, "hot" if i % 3 else f"s{i % 5}", "en", i, f"line {i}\nend") for i in range(95)]
    made = report(spark, rows)
    assert made == plain_manifest(rows)
    assert {r[-1] for r in made} == {True, False}


@pytest.mark.parametrize("rows", [ODD[:1], ODD[4:], []])
def test_manifests_of_few_rows(spark, rows):
    assert report(spark, rows) == (plain_manifest(rows) if rows else [])


def test_proofs_lead_to_the_root(spark):
    rows = spark.createDataFrame([(i, "s", digest(str(i)), i) for i in range(10)], "doc_id int, source string, leaf string, place int")
    made = manifest.build_manifest(rows)
    assert made.columns == ["doc_id", "source", "leaf", "place", "subroot", "root", "proof"]
    held = made.select("place", (manifest.folded(made["leaf"], made["proof"]) == made["root"]).alias("holds")).collect()
    assert sorted(tuple(r) for r in held) == [(i, True) for i in range(10)]
