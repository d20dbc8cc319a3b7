"""Corpus operators on small rows made up here, against brute force or exact round trips."""

import os
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from roadlens.llm import fingerprints, html_text, licenses, lines, mixing, neighbours, packing, preferences, quality, similar

WORDS = [f"w{i}" for i in range(400)]


@pytest.fixture(scope="module")
def texts():
    """Odd rows, copies and near copies among random texts."""
    rng = np.random.default_rng(5)
    made = [" ".join(rng.choice(WORDS, n)) for n in (60, 80, 7, 3, 500)]
    near = made[0].split()
    near[30] = "changed"
    rows = [*made, made[1], " ".join(near), made[0] + "\n" + made[2], None, "", " \n ", "x", "x", "é 日本 😀\n\n" + made[4]]
    return list(enumerate(rows))


@pytest.fixture(scope="module")
def docs(spark, texts):
    """The texts with columns whose names operators might use themselves."""
    rows = [(i, t, "ab"[i % 2] if i % 5 else None, 0, "kept") for i, t in texts]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, size long, node string")


def grams(text, width=5):
    w = (text or "").split()
    return {tuple(w[i : i + width]) for i in range(max(1, len(w) - width + 1))} if w else set()


def jaccard(a, b):
    return len(a & b) / len(a | b) if a | b else 0.0


def test_similar_documents_equal_brute_force(docs, texts):
    sets = {i: grams(t) for i, t in texts}
    alike = {i: {j for j in sets if j != i and sets[i] and jaccard(sets[i], sets[j]) >= 0.8} for i in sets}
    got = {r["doc_id"]: r for r in similar.similar_documents(docs).collect()}
    assert {i: r["n_links"] for i, r in got.items()} == {i: len(a) for i, a in alike.items()}
    assert all(got[i]["class_id"] == got[j]["class_id"] for i in alike for j in alike[i])
    assert [got[i]["class_id"] for i in (8, 9, 10)] == [8, 9, 10]


def test_repeated_lines_equal_brute_force(docs, texts):
    earlier, want = [], {}
    for i, t in texts:
        kept = []
        for line in (t or "").split("\n"):
            words = set(line.split())
            if not words or all(jaccard(words, e) < 0.8 for e in earlier):
                kept.append(line)
            earlier += [words] if words else []
        want[i] = t if t is None else "\n".join(kept)
    got = lines.drop_repeated_lines(docs)
    assert got.columns == [*docs.columns, "n_lines", "n_removed"]
    assert {r["doc_id"]: r["text"] for r in got.collect()} == want


def test_license_rules(spark):
    rows = [(1, "Licensed under CC BY-NC 4.0."), (2, "GNU General Public License, version 3; all\nRIGHTS (reserved)"), (3, None), (4, "all rights are reserved")]
    got = {r["doc_id"]: r for r in licenses.scan_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert [(p["start"], p["label"]) for p in got[1]["phrases"]] == [(2, "cc-by")]
    assert [d["label"] for d in got[1]["detections"]] == ["cc-by-nc-4.0"]
    assert [(p["start"], p["label"]) for p in got[2]["phrases"]] == [(1, "gpl"), (6, "reserved")]
    assert got[3]["n_words"] == 0 and got[3]["phrases"] == [] and got[4]["phrases"] == []


def test_spdx_identifiers_need_no_long_name(spark):
    ids = (
        "Apache-2.0 MIT MIT-0 X11 ISC BSD-2-Clause BSD-3-Clause BSD-4-Clause 0BSD AGPL-3.0-only LGPL-2.1-or-later LGPL-2.0-only GPL-2.0-only GFDL-1.3-or-later "
        "MPL-2.0 EPL-2.0 CPL-1.0 CDDL-1.0 EUPL-1.2 OSL-3.0 AFL-3.0 Artistic-2.0 BSL-1.0 BUSL-1.1 PSF-2.0 PHP-3.01 Ruby Zlib libpng-2.0 OpenSSL PostgreSQL Unlicense "
        "WTFPL MS-PL MS-RL OFL-1.1 ODbL-1.0 ECL-2.0 UPL-1.0 CECILL-2.1 MulanPSL-2.0"
    ).split()
    df = spark.createDataFrame([(i, f"// SPDX-License-Identifier: {name}") for i, name in enumerate(ids)], "doc_id long, text string")
    got = {ids[r["doc_id"]]: [d["label"] for d in r["detections"]] for r in licenses.scan_licenses(df).collect()}
    plain = lambda name: name.lower().removesuffix("-only").removesuffix("-or-later").replace("mulanpsl", "mulan")
    assert got == {name: [plain(name)] for name in ids}


def test_license_texts_and_short_names(spark):
    want = {
        "Redistribution and use in source and binary forms, with or without modification, are permitted": ["bsd"],
        "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products": ["bsd-3-clause"],
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software": ["mit"],
        "Permission is hereby granted, free of charge": ["mit"],
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice": ["isc"],
        "under the terms of the GNU Lesser General Public License as published by the Free Software Foundation; either version 3 of the License": ["lgpl-3.0"],
        "This is GPLv3 code": ["gpl-3.0"], "Some LGPL 2.1 parts": ["lgpl-2.1"], "Released under MIT": ["mit"], "Available under the GPL": ["gpl"], "Apache-2.0 licensed": ["apache-2.0"],
        "He studied at MIT, then saw an EPL match end 2-0": [],
        "Creative Commons Attribution-ShareAlike 4.0 International": ["cc-by-sa-4.0"],
        "see https://creativecommons.org/licenses/by-nc/3.0/deed": ["cc-by-nc-3.0"],
        "http://www.apache.org/licenses/LICENSE-2.0": ["apache-2.0"],
        "<https://www.gnu.org/licenses/gpl-3.0.html>": ["gpl-3.0"],
        "https://opensource.org/licenses/MIT": ["mit"],
        "This code is GPL": ["gpl"], "under a BSD-style license": ["bsd"],
        "THE SOFTWARE IS PROVIDED \"AS IS\", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED": ["mit"],
        "dual licensed under the MIT and GPL licenses": ["mit", "gpl"],
        "the code is an epl of sorts, and the project is fine": [],
        "Creative Commons was founded in 2001": [], "We moved to Boost Road; the library is open": [],
    }
    df = spark.createDataFrame(list(enumerate(want)), "doc_id long, text string")
    got = {r["doc_id"]: [d["label"] for d in r["detections"]] for r in licenses.scan_licenses(df).collect()}
    assert got == dict(enumerate(want.values()))


def test_mix_keeps_targets_and_bounds(spark):
    rng = np.random.default_rng(1)
    rows = [(i, "w " * int(n), [None, "a", "b", "c"][i % 4]) for i, n in enumerate(rng.integers(0, 60, 4000))]
    df = spark.createDataFrame(rows, "doc_id long, text string, source string")
    got = mixing.mix_sources(df).collect()
    assert len(got) == len(rows) and all(0 <= r["taken"] <= 2 * r["size"] for r in got)
    taken, target = {}, {}
    for r in got:
        taken[r["source"]] = taken.get(r["source"], 0) + r["taken"]
        target[r["source"]] = r["target"]
    assert sum(target.values()) == pytest.approx(1.5 * sum(r["size"] for r in got))
    assert all(abs(taken[s] - target[s]) <= 60 for s in target)
    assert sorted(map(str, got)) == sorted(map(str, mixing.mix_sources(df).collect()))


def test_fingerprints_tell_likeness(docs, texts):
    got = {r["doc_id"]: r for r in fingerprints.fingerprint_documents(docs).collect()}
    text = [t or "" for _, t in texts]
    assert got[1]["fingerprint"] == got[5]["fingerprint"] and got[8]["fingerprint"] == got[9]["fingerprint"] == ""
    for i, t in enumerate(text):
        half = len(t) // 2
        edited = t[: len(t) - half] + text[(i + 1) % len(text)][:half]
        assert got[i]["n_chars"] == len(t)
        assert got[i]["near_edited"] == pytest.approx(jaccard(grams(t), grams(edited)) if t.split() or edited.split() else 1.0, abs=0.2)


def test_nearest_vectors_reach_their_recall(spark):
    rng = np.random.default_rng(2)
    v = rng.normal(size=(1500, 16))
    v[100:160] = v[100]
    rows = [(i, x.tolist()) for i, x in enumerate(v)] + [(9001, None), (9002, [0.0] * 16), (9003, [float("nan")] * 16), (9004, [1.0])]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = {}
    for r in neighbours.nearest_vectors(df, df.where("vec_id % 20 = 0"), k=10).collect():
        got.setdefault(r["query_id"], []).append((r["rank"], r["vec_id"]))
    assert set(got) == set(range(0, 1500, 20))
    found = 0
    for q, near in got.items():
        scores = v @ v[q]
        scores[q] = -np.inf
        best = np.lexsort((np.arange(1500), -np.round(scores, 9)))[:10]
        assert [rank for rank, _ in sorted(near)] == list(range(1, 11))
        found += len(set(best.tolist()) & {i for _, i in near})
    assert found >= 0.9 * 10 * len(got)


def test_one_long_vector_leaves_the_recall(spark):
    rng = np.random.default_rng(4)
    v = rng.normal(size=(1500, 64))
    v /= np.linalg.norm(v, axis=1)[:, None]
    v[7] *= 10_000
    df = spark.createDataFrame([(i, x.tolist()) for i, x in enumerate(v)], "vec_id long, embedding array<double>")
    got = {}
    for r in neighbours.nearest_vectors(df, df.where("vec_id % 20 = 0"), k=20).collect():
        got.setdefault(r["query_id"], set()).add(r["vec_id"])
    best = {q: set(np.argsort(-np.where(np.arange(1500) == q, -np.inf, v @ v[q]))[:20].tolist()) for q in range(0, 1500, 20)}
    assert all((7 in got[q]) == (7 in best[q]) for q in best)
    assert sum(len(got[q] & best[q]) for q in best) >= 0.9 * 20 * len(best)


def test_lengths_spread_evenly_leave_the_recall(spark):
    rng = np.random.default_rng(6)
    v = rng.normal(size=(3000, 32))
    v *= (rng.uniform(0.05, 1, 3000) / np.linalg.norm(v, axis=1))[:, None]
    df = spark.createDataFrame([(i, x.tolist()) for i, x in enumerate(v)], "vec_id long, embedding array<double>")
    got = {}
    for r in neighbours.nearest_vectors(df, df.where("vec_id % 20 = 0"), k=20).collect():
        got.setdefault(r["query_id"], set()).add(r["vec_id"])
    best = {q: set(np.argsort(-np.where(np.arange(3000) == q, -np.inf, v @ v[q]))[:20].tolist()) for q in range(0, 3000, 20)}
    assert sum(len(got[q] & best[q]) for q in best) >= 0.95 * 20 * len(best)


def test_packing_holds_every_id_once(docs, texts):
    path = os.path.join(os.environ["TOKENIZER_DIR"], packing.TOKENIZER_FILE)
    tokenizer = packing.Tokenizer.from_file(path)
    ids = {i: [*tokenizer.encode(t or "", add_special_tokens=False).ids, 1] for i, t in texts}
    pieces = packing.pack_documents(docs, path, capacity=64).collect()
    at = dict.fromkeys(ids, 0)
    for r in sorted(pieces, key=lambda r: (r["doc_id"], r["start"])):
        own = ids[r["doc_id"]][r["start"] : r["start"] + r["length"]]
        assert r["start"] == at[r["doc_id"]] and r["doc_tokens"] == len(ids[r["doc_id"]])
        assert r["ids_crc32"] == zlib.crc32(np.array(own, "<u4").tobytes())
        at[r["doc_id"]] += r["length"]
    assert at == {i: len(x) for i, x in ids.items()}
    filled = {}
    for r in sorted(pieces, key=lambda r: (r["sequence_id"], r["offset"])):
        assert r["offset"] == filled.get(r["sequence_id"], 0)
        filled[r["sequence_id"]] = r["offset"] + r["length"]
    assert max(filled.values()) <= 64


def test_page_text_leaves_the_frame_out():
    # A page made up for this test.
    page = (
        "<title>T</title><nav><a>Menu</a></nav><div class='cookie-notice'>We use cookies</div><div id=content><h1>Head &amp; line</h1>"
        "<p>A long  paragraph\n with <b>bold</b> words, and many more of them to read.<p>Short.<script>x='<p>no</p>'</script></div>"
        "<div class=comments><p>First!</p></div><aside>Side</aside><footer>&copy; us</footer>"
    )
    assert html_text.page_text(page) == "Head & line\n\nA long paragraph with bold words, and many more of them to read.\n\nShort."
    assert html_text.page_text(None) == "" == html_text.page_text("<p></p>")


def test_page_text_keeps_all_parts_of_an_article():
    # Pages made up for this test.
    long, short = "Many words of the first section stand here. " * 20, "The second section says less, but it says it. " * 3
    menu = "<div><ul><li><a href=/>Home</a><li><a href=/a>About</a></ul></div>"
    want = f"Title\n\n{long.strip()}\n\n{short.strip()}"
    for start, end in (("<article>", "</article>"), ("<div>", "</div>"), ("", "")):
        page = f"<body>{menu}{start}<h1><a href=/t>Title</a></h1><div class=body><p>{long}</p></div><section><p>{short}</p></section>{end}</body>"
        assert html_text.page_text(page) == want


def test_page_text_keeps_articles_in_forms_and_under_slugs():
    # Pages made up for this test.
    parts = "<h2 id=search-results>Results</h2><p>What the search for words found.</p><section id=related-work><h2 id=menu-design>Menus</h2><p>Who else wrote of them.</p></section>"
    want = "Results\n\nWhat the search for words found.\n\nMenus\n\nWho else wrote of them."
    controls = "<label>Find</label><input name=q><select><option>All</select><button>Go</button>"
    assert html_text.page_text(f"<body><form id=form1>{controls}<article>{parts}</article></form></body>") == want
    assert html_text.page_text(f"<body><form id=form1>{controls}<div><p>{want}</div></form></body>") == " ".join(want.split())
    assert html_text.page_text(f"<body><form>Find it {controls}</form><article>{parts}<div id=comments>First!</div></article></body>") == want


def test_preferences_share_their_start(spark):
    # Chat turns made up for this test.
    start, good, bad = [("user", "Hi"), ("assistant", "Hello"), ("user", "Why?")], [("assistant", "Because.")], [("assistant", None)]
    df = spark.createDataFrame([(1, start + good, start + bad), (2, start, start), (3, None, good)], f"pair_id long, chosen {preferences.TURNS}, rejected {preferences.TURNS}")
    got = {r["pair_id"]: r for r in preferences.format_preferences(df).collect()}
    assert got[1]["n_common"] == 3 and got[1]["prompt"].endswith("Why?<|end|>\n")
    span = got[1]["chosen_mask"][0]
    assert got[1]["chosen"][span["start"] : span["start"] + span["length"]] == "Because.<|end|>\n"
    assert (got[2]["n_common"], got[2]["chosen"], got[2]["rejected"]) == (3, "", "")
    assert (got[3]["prompt"], got[3]["chosen"]) == ("", "")


def test_quality_learns_held_out_texts(spark):
    rng = np.random.default_rng(3)
    rows = [(i, " ".join(w.upper() + "!!" if i % 3 == 0 else w for w in rng.choice(WORDS, 40)), int(i % 3 > 0)) for i in range(300)]
    df = spark.createDataFrame(rows, "doc_id long, text string, label int")
    model = quality.train_quality(df, df.where("doc_id < 200"))
    held = quality.score_quality(df.where("doc_id >= 200"), model, "score").collect()
    assert np.mean([(r["score"] >= 0.5) == r["label"] for r in held]) > 0.95


def test_empty_tables(docs, spark):
    none = docs.where("false")
    vectors = spark.createDataFrame([], "vec_id long, embedding array<float>")
    for result in (
        similar.similar_documents(none), lines.drop_repeated_lines(none), licenses.scan_licenses(none), mixing.mix_sources(none),
        fingerprints.fingerprint_documents(none), packing.pack_documents(none), neighbours.nearest_vectors(vectors, vectors),
        quality.score_quality(none, quality.train_quality(none, none.select("doc_id", F.lit(1).alias("label"))), "score"),
    ):
        assert result.count() == 0


def test_lines_are_found_by_their_first_place(spark):
    line = "one line of words that stands in several documents"
    rows = [(-3, f"first\n{line}"), (-3, line), (2**62, f"{line}\nlast"), (7, f"{line} again")]
    got = lines.repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(map(tuple, got)) == [(-3, 1), (7, 0), (2**62, 0)]


def test_mix_makes_up_for_huge_documents(spark):
    rng = np.random.default_rng(8)
    rows = [(i, "w " * int(n), "ab"[i % 2]) for i, n in enumerate(rng.integers(20, 400, 300))] + [(1000, "w " * 9000, "a"), (1001, "w " * 7000, "b"), (1002, "w " * 3000, "b")]
    df = spark.createDataFrame(rows, "doc_id long, text string, source string")
    for seed in range(4):
        taken, target = {}, {}
        for r in mixing.mix_sources(df, seed=seed).collect():
            taken[r["source"]] = taken.get(r["source"], 0) + r["taken"]
            target[r["source"]] = r["target"]
        assert all(abs(taken[s] - t) <= 0.01 * t for s, t in target.items())


def test_lines_around_the_short_sketch_lose_no_match(spark):
    # Made-up words; every second line is an earlier one with some words replaced.
    rng = np.random.default_rng(5)
    texts = []
    for i in range(160):
        n = int(rng.integers(50, 80))
        words = [f"w{w}" for w in rng.permutation(400)[:n]]
        if i % 2:
            words = texts[int(rng.integers(0, i))].split()
            words[: int(rng.integers(0, 12))] = [f"x{w}" for w in rng.permutation(40)[: int(rng.integers(0, 10))]]
        texts.append(" ".join(words))
    sets = [set(t.split()) for t in texts]
    want = {i for i, s in enumerate(sets) if any(len(s & e) >= 0.8 * len(s | e) for e in sets[:i])}
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {r["doc_id"] for r in lines.repeated_lines(docs).collect()} == want and 20 < len(want) < 140
    batch = pa.RecordBatch.from_arrays([pa.array(range(160)), pa.array(texts)], ["doc_id", "text"])
    (described,) = lines._describer(np.full(lines.CELLS, 2), 0.8)(iter([batch]))
    assert all((line["sketch2"] == 0) == (line["size"] <= 64) for of_doc in described["lines"].to_pylist() for line in of_doc)
