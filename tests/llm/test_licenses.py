"""Licence notices by cosine, against a plain version that compares every line with every notice."""

from __future__ import annotations

import math
import re
from collections import Counter

from lakeforge.llm.licenses import LEAST_COSINE, NOTICES, NoticeVectors, file_licences, stated_licences


def _plain(text: str | None) -> tuple[str, float] | None:
    known, best = NoticeVectors(), []
    for line in re.split(r"[\r\n]+", text or ""):
        words = Counter(re.findall("[a-z0-9]+", line.lower()))
        v = {w: n * known.idf.get(w, known.unseen) for w, n in words.items()}
        norm = math.sqrt(sum(x * x for x in v.values())) or 1.0
        for name, notice in known.vectors:
            cosine = round(sum(x * notice.get(w, 0.0) for w, x in v.items()) / norm, 9)
            if cosine >= LEAST_COSINE:
                best.append((-cosine, name))
    return (min(best)[1], -min(best)[0]) if best else None


def test_notices_match_the_plain_version(spark):
    texts = [None, "", "\n\n", "plain words under a tree", "mit " * 50, "Permission granted " * 3000]
    for notice in (n for ns in NOTICES.values() for n in ns):
        texts += [notice, f"# {notice.upper()}.", f"first line\r\n{notice} and more\nlast", f"{notice} {notice}",
                  " ".join(notice.split()[: len(notice.split()) // 2]), notice + " other words" * 10]
    texts.append("Released under the MIT License\nLicensed under CC BY-NC 4.0")  # a tie goes to the first by name
    rows = spark.createDataFrame(list(enumerate(texts)), "id long, text string")
    got = {r["id"]: (r["licence"], r["cosine"]) for r in stated_licences(rows, "id").collect()}
    want = {i: found for i, t in enumerate(texts) if (found := _plain(t))}
    assert {i: v[0] for i, v in got.items()} == {i: v[0] for i, v in want.items()}
    assert all(abs(got[i][1] - want[i][1]) < 1e-8 for i in want)


def test_nearest_folder_with_a_licence_file_decides(spark):
    files = [(1, "a/LICENSE", "Released under the MIT License"), (2, "a/b/x.py", "code"), (3, "a/b/c/COPYING", None),
             (4, "d/x.py", "code"), (5, None, "code"), (6, "a/b/y.py", "Licensed under CC BY-NC 4.0")]
    rows = spark.createDataFrame(files, "file_id long, path string, text string")
    got = {r["file_id"]: (r["licence"], r["inherited_from"]) for r in file_licences(rows).collect()}
    assert got == {1: ("MIT", None), 2: ("MIT", "a"), 3: ("MIT", "a"), 4: (None, None), 5: (None, None),
                   6: ("CC-BY-NC-4.0", None)}
    assert file_licences(rows.where("false")).count() == 0
