"""Corpus operators against brute force, exact sums and held-out cases, on small made-up rows with odd ones."""

import hashlib
import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from flowsight.llm import language_scores
from flowsight.llm import words as W
from flowsight.llm.components import connected_components
from flowsight.llm.decontaminate import find_passages, without_passages
from flowsight.llm.exact_copies import exact_copies
from flowsight.llm.language_scores import score_language
from flowsight.llm.licenses import Scanner, resolve, scan_licenses, signatures
from flowsight.llm.mixing import mix_sources, repeat_documents
from flowsight.llm.repeated_lines import drop_repeated_lines
from flowsight.llm.sharding import assign_shards
from flowsight.llm.similar_documents import one_of_each, similar_documents
from flowsight.llm.toxicity import score_toxicity, without_toxic
from flowsight.llm.url_filter import judge_urls

# Every word of these texts is made up for the tests.
random.seed(5)
VOCABULARY = ["".join(random.choices("abcdefgäñ", k=random.randint(2, 7))) for _ in range(900)]


def prose(n, seed=None):
    pick = random.Random(seed) if seed is not None else random
    return " ".join(pick.choices(VOCABULARY, k=n))


def table(spark, rows, schema="doc_id bigint, text string, source string, size string"):
    return spark.createDataFrame(rows, schema)


def small_corpus():
    base = prose(120, 1)
    changed = base.split()
    changed[60] = "other"
    return [(1, base, "a", ""), (2, base.upper() if base.isascii() else base, "a", ""), (3, " ".join(changed), "b", None),
            (4, "", None, ""), (5, None, None, ""), (6, "one", "a", ""), (7, "One", "a", ""), (7, "One", "a", ""),
            (None, "one two three", "c", ""), (8, prose(3000, 2), "c", ""), (9, "   \n\t ", "c", "")]


def test_words_split_like_the_pattern():
    import re
    texts = ["Ab c\tD\n\ne", None, "", "é É x-1", "   ", "x" * 50, "a b c"]
    found = W.split_words(pa.array(texts))
    expected = [re.findall(r"[^\x20\x09-\x0D]+", t or "") for t in texts]
    assert [[found.text(i) for i in range(a, b)] for a, b in zip(found.firsts[:-1], found.firsts[1:])] == expected
    assert found.hashes[0] == W.word_hashes(["aB"])[0] != W.word_hashes(["ba"])[0]
    assert W.word_hashes(["É"])[0] != W.word_hashes(["é"])[0]


def test_words_do_not_depend_on_block_ends(monkeypatch):
    texts = pa.array([prose(400), "x" * 300, prose(90)])
    whole = W.split_words(texts)
    monkeypatch.setattr(W, "_BLOCK", 64)
    parts = W.split_words(texts)
    assert (whole.hashes == parts.hashes).all() and (whole.firsts == parts.firsts).all()


def test_components(spark):
    links = [(i, i + 1) for i in range(10, 40)] + [(3, 2), (2, 3), (50, 51), (52, 51)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "x bigint, y bigint")).collect()}
    assert found == {**{i: 10 for i in range(10, 41)}, 2: 2, 3: 2, 50: 50, 51: 50, 52: 50}


def brute_groups(rows, words, percent):
    sets = []
    for _, text, *_ in rows:
        w = [x for x in (text or "").translate({i: i + 32 for i in range(65, 91)}).split()]
        sets.append({tuple(w[i:i + words]) for i in range(max(1, len(w) - words + 1))} if w else set())
    group = list(range(len(rows)))
    for i in range(len(rows)):
        for j in range(i):
            both = len(sets[i] & sets[j])
            if both and 100 * both >= percent * len(sets[i] | sets[j]):
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    least = defaultdict(list)
    for g, r in zip(group, rows):
        least[g].append(r[0])
    return Counter((r[0], len(s), min([x for x in least[g] if x is not None], default=None))
                   for r, s, g in zip(rows, sets, group))


@pytest.mark.parametrize("words,percent", [(4, 85), (5, 80)])
def test_similar_documents_match_brute_force(spark, words, percent):
    rows = small_corpus()
    base = prose(90, 3).split()
    for i in range(40):  # near copies, chained by small edits, of one text and of a short one
        copy = list(base)
        for _ in range(i % 6):
            copy[random.randrange(90)] = random.choice(VOCABULARY)
        rows.append((100 + i, " ".join(copy), "x", ""))
        rows.append((200 + i, " ".join(base[:12 + i % 5]), "x", ""))
    found = similar_documents(table(spark, rows), words, percent)
    assert Counter(map(tuple, found.collect())) == brute_groups(rows, words, percent)
    kept = one_of_each(table(spark, rows), words=words, percent=percent)
    assert kept.columns == ["doc_id", "text", "source", "size"]
    # Documents without words all stay, and each group of others leaves one.
    groups = {c for _, n, c in brute_groups([(i, *r[1:]) for i, r in enumerate(rows)], words, percent) if n}
    assert kept.where("length(trim(translate(text, '\\n\\t', ''))) > 0").count() == len(groups)


def test_similar_documents_of_an_empty_table(spark):
    assert similar_documents(table(spark, [])).count() == 0


@pytest.mark.parametrize("digits", [64, 0])
def test_exact_copies(spark, digits):
    rows = small_corpus()
    found = exact_copies(table(spark, rows), digest_digits=digits).collect()
    low = lambda t: (t or "").translate({i: i + 32 for i in range(65, 91)})
    groups = defaultdict(list)
    for r in rows:
        groups[low(r[1])].append(r[0])
    expected = Counter()
    for r in rows:
        ids = groups[low(r[1])]
        keep = max((i for i in ids if i is not None), default=None)
        expected[r[0], keep, len(ids), r[0] == keep, hashlib.sha256(low(r[1]).encode()).hexdigest()] += 1
    assert Counter(map(tuple, found)) == expected


def test_shards_fit_their_limit_and_hold_every_row(spark):
    rows = [(i, prose(40, i), "a", "") for i in range(300)] + [(7, "same text " * 30, "a", "")] * 60 + small_corpus()
    found = assign_shards(table(spark, rows), limit_bytes=4000).select("document.*", "bytes", "shard").collect()
    assert Counter((r.doc_id, r.text) for r in found) == Counter((r[0], r[1]) for r in rows)
    load, count = Counter(), Counter()
    for r in found:
        assert r.bytes == len((r.text or "").encode())
        load[r.shard] += r.bytes
        count[r.shard] += 1
    assert all(load[s] <= 4000 or count[s] == 1 for s in load)
    assert {r.shard for r in assign_shards(table(spark, small_corpus()[:3])).collect()} == {"all"}
    assert assign_shards(table(spark, [])).count() == 0


def test_source_mix_reaches_its_targets(spark):
    rows = [(i, prose(5 + i % 90, i), "abcdef"[i % 3 + i % 4] if i % 11 else None, "") for i in range(400)]
    rows += small_corpus()
    found = mix_sources(table(spark, rows)).select("document.*", "taken", "source_size", "target", "size").toDF(
        "doc_id", "text", "source", "extra", "taken", "source_size", "target", "words").collect()
    sizes = Counter()
    for r in rows:
        sizes[r[2]] += len((r[1] or "").split())
    order = sorted((s for s in sizes if s is not None)) + [None]
    weights = {s: (5, 2, 1)[i % 3] for i, s in enumerate(order)}
    target, left = {}, 1.5 * sum(sizes.values())
    while True:  # clamp, then deal the rest out again
        free = [s for s in order if s not in target]
        level = left / sum(weights[s] for s in free)
        full = [s for s in free if 2 * sizes[s] < level * weights[s]]
        if not full:
            target |= {s: level * weights[s] for s in free}
            break
        for s in full:
            target[s] = 2 * sizes[s]
            left -= 2 * sizes[s]
    taken = Counter()
    for r in found:
        assert r.words == len((r.text or "").split()) and r.taken <= 2 * r.words
        assert r.source_size == sizes[r.source] and r.target == pytest.approx(target[r.source])
        taken[r.source] += r.taken
    assert all(abs(taken[s] - target[s]) <= 2 for s in order)
    again = mix_sources(table(spark, rows)).select("document.doc_id", "taken")
    assert Counter(map(tuple, again.collect())) == Counter((r.doc_id, r.taken) for r in found)
    assert repeat_documents(mix_sources(table(spark, rows))).columns == ["doc_id", "text", "source", "size"]
    assert mix_sources(table(spark, [])).count() == 0


def test_benchmark_passages_are_found_with_replaced_words(spark):
    items = [(1, prose(30, 11)), (2, prose(16, 12)), (3, "too short"), (4, None), (None, prose(30, 13))]
    near = items[0][1].upper().replace("Ä", "ä").replace("Ñ", "ñ").split()
    near[6] = near[13] = near[21] = "new"
    docs = [(1, prose(50, 14) + " " + " ".join(near) + " " + prose(5, 15), "", ""), (2, items[1][1], "", ""),
            (3, " ".join(items[0][1].split()[:9]), "", ""), (4, None, "", ""), (5, "", "", ""), (6, prose(2000, 16), "", "")]
    benchmark = spark.createDataFrame(items, "item_id bigint, text string")
    found = {tuple(r) for r in find_passages(table(spark, docs), benchmark).collect()}
    assert found == {(1, 1, 50, 30, 27), (2, 2, 0, 16, 16)}
    assert {r.doc_id for r in without_passages(table(spark, docs), benchmark).collect()} == {3, 4, 5, 6}
    assert find_passages(table(spark, docs), benchmark.limit(0)).count() == 0


def test_every_stretch_with_enough_agreeing_words_is_found(spark):
    """Up to a fifth of the words is replaced anywhere, also at the ends and side by side."""
    pick, docs, items, expected = random.Random(21), [], [], set()
    for i in range(400):
        words = prose(pick.randint(13, 20), 5000 + i).split()
        items.append((i, " ".join(words)))
        for at in pick.sample(range(len(words)), pick.randint(1, 5)):
            words[at] = "new"
        docs.append((i, " ".join(words), "", ""))
        same = [a == b for a, b in zip(words, items[i][1].split())]
        if any(5 * sum(same[a:b]) >= 4 * (b - a) for a in range(len(same)) for b in range(a + 13, len(same) + 1)):
            expected.add((i, i))
    found = find_passages(table(spark, docs), spark.createDataFrame(items, "item_id bigint, text string")).collect()
    assert {(r.doc_id, r.item_id) for r in found} == expected and 200 < len(expected) < 400
    assert all(r.n_words >= 13 and 5 * r.n_same >= 4 * r.n_words for r in found)


def toxic_corpus(spark):
    # "zurk" and "blant" are insults only in these made-up documents.
    rows, labels = [], []
    for i in range(400):
        toxic = i % 5 == 0
        text = prose(40, i) + (". you zurk blant " if toxic else ". ") + prose(20, i + 1000)
        rows.append((i, text, "", ""))
        labels.append((i, int(toxic)))
    rows += [(1000, "You are an idiot.", "", ""), (1001, None, "", ""), (1002, "", "", ""), (None, "fine", "", "")]
    return table(spark, rows), spark.createDataFrame(labels + [(None, 1), (3, None)], "doc_id bigint, toxic int")


def test_toxicity_learns_insults_for_held_out_documents(spark):
    docs, labels = toxic_corpus(spark)
    found = {r.doc_id: r for r in score_toxicity(docs, labels).collect()}
    aside = [r for i, r in found.items() if r.held_out and i < 400]
    assert len(aside) > 40 and all(r.predicted == (r.doc_id % 5 == 0) for r in aside)
    assert found[1001].predicted == found[1002].predicted == found[None].predicted == 0
    assert all(0 <= r.score <= 1 for r in found.values())
    assert 1002 in {r.doc_id for r in without_toxic(docs, labels).collect()}
    assert {r.doc_id: r.predicted for r in score_toxicity(docs, labels.limit(0)).collect()}[1000] == 1


def test_licenses(spark):
    texts = [(1, "Used under the MIT  license; under-the-mit-license."), (2, "Licensed under CC BY-NC 4.0."),
             (3, "This work is licensed under the GNU General Public License, version 3."), (4, None), (5, ""),
             (6, "Apache License, Version 2.0. All rights reserved."), (7, "permitted under common rules")]
    found = {r.doc_id: r for r in scan_licenses(table(spark, [(*t, "", "") for t in texts])).collect()}
    assert (found[1].n_words, found[1].n_base, found[1].first_word, found[1].last_word, found[1].labels) == (9, 2, 1, 5, "mit")
    assert (found[2].base_labels, found[2].labels, found[2].score) == ("cc-by-nc", "cc-by-nc", 1.0)
    assert (found[3].base_labels, found[3].labels) == ("", "gpl-3")
    assert found[6].base_labels == "apache-2" and found[6].labels == "all-rights-reserved,apache-2"
    assert [(found[i].n_base, found[i].first_word, found[i].labels, found[i].score) for i in (4, 5, 7)] == [(0, None, "", 0)] * 3


LICENSE_NAMES = """MIT; MIT-0; Apache 1.1; Apache License, Version 2.0; Apache2; FreeBSD; 2-clause BSD; BSD-3-Clause; original BSD; BSD
GNU GPL 1; GNU General Public License v2; GNU GPL 3.0; GNU GPL; GPLv2; GPL2; GPL-2.0; GPLv3; GPL3
GNU Lesser General Public License 2.1; GNU Lesser General Public License v3; GNU Lesser General Public License; LGPL; LGPLv3
GNU Affero General Public License; AGPL; AGPLv3; GNU Free Documentation License; Mozilla Public License 1.1
Mozilla Public License; MPLv2; MPL-2.0; Eclipse Public License 1.0; Eclipse Public License; CDDL; CDDL1.0
Common Development and Distribution License; EUPL; EUPLv1.2; European Union Public Licence; Artistic License; ISC; zlib
Boost Software License; Unlicense; WTFPL; SIL Open Font License; Open Database License; Python Software Foundation License
CC0; CC-BY-NC-ND; CC-BY-NC-SA; CC-BY-NC; CC-BY-ND; CC-BY-SA; CC-BY 4.0; Creative Commons Attribution-NonCommercial-ShareAlike
Creative Commons Attribution-NonCommercial; Creative Commons Attribution-ShareAlike; Creative Commons Attribution"""


# Sentences as license notices have them.
NOTICES = """All rights reserved
in the public domain
Proprietary and confidential
Redistribution and use in source and binary forms are permitted
Permission is hereby granted, free of charge, to any person obtaining a copy
Permission to use, copy, modify, and/or distribute this software for any purpose
Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted.
under the terms of the GNU General Public License as published by the Free Software Foundation; either version 2 of the License
under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License
under the terms of the GNU Library General Public License as published by the Free Software Foundation; either version 2 of the License
under the terms of the GNU Lesser General Public License as published by the Free Software Foundation; either version 2.1 of the License
under the terms of the GNU Lesser General Public License as published by the Free Software Foundation, version 3.
under the terms of the GNU Affero General Public License as published by the Free Software Foundation, either version 3 of the License
you may not use this file except in compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0
shall be included in all copies or substantial portions of the Software
https://opensource.org/licenses/MIT
Except as contained in this notice, the name of the X Consortium shall not be used in advertising
Redistributions of source code must retain the above copyright notice
Neither the name of the University nor the names of its contributors may be used to endorse or promote products derived from this software
All advertising materials mentioning features or use of this software must display the following acknowledgement
This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.
The contents of this file are subject to the Mozilla Public License Version 1.1
made available under the terms of the Eclipse Public License v1.0
made available under the terms of the Eclipse Public License 2.0
subject to the terms of the Common Development and Distribution License
modify this document under the terms of the GNU Free Documentation License
Altered source versions must be plainly marked as such
Distributed under the Boost Software License, Version 1.0.
This is free and unencumbered software released into the public domain
do what the fuck you want to public license
As long as you retain this notice you can do whatever you want with this stuff
This Font Software is licensed under the SIL Open Font License, Version 1.1.
This product includes software developed by the OpenSSL Project
Microsoft Public License
http://creativecommons.org/publicdomain/zero/1.0/
http://creativecommons.org/licenses/by/4.0/
http://creativecommons.org/licenses/by-sa/4.0/
http://creativecommons.org/licenses/by-nd/4.0/
http://creativecommons.org/licenses/by-nc/2.5/
http://creativecommons.org/licenses/by-nc-sa/4.0/
http://creativecommons.org/licenses/by-nc-nd/4.0/
Unauthorized copying of this file, via any medium is strictly prohibited"""


def test_every_license_signature_is_reached_by_its_keyword():
    sentences = ["SPDX-License-Identifier: {}", "licensed under {}", "License: {}", "governed by the {}", "\u201c{} license\u201d"]
    texts = [sentence.format(name) for name in LICENSE_NAMES.replace("\n", "; ").split("; ") for sentence in sentences]
    texts += NOTICES.splitlines()
    reached = set()
    for text, found in zip(texts, Scanner({}).scan(pa.array(texts)).to_pylist()):
        finds = [(m.start(), m.end(), order, rule) for order, rule in enumerate(signatures())
                 for m in rule.pattern.finditer(text.lower())]
        reached |= {order for _, _, order, _ in finds}
        assert finds and found["labels"] == ",".join(sorted({rule.label for rule in resolve(finds)})), text
    assert reached == set(range(len(signatures())))


def test_url_rules_and_models(spark):
    rules = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}
    urls = [f"http://{random.choice(['blue', 'moon'])}{i}.example.net/en/{i}" for i in range(300)]
    urls += [f"http://{random.choice(['cash', 'spin'])}{i}.other.net/x/{i}" for i in range(300)]
    odd = ["HTTPS://A.Example.NET/en/x?y#z", "http://net", "http://netx/", "no host", None, "http://b.org/fr/", "http://b.org/frx"]
    odd += ["http://bluemoon.example.edu/en/5", "http://cashspin.other.edu/x/5"]
    pages = spark.createDataFrame([(i, u) for i, u in enumerate(urls + odd)], "page_id bigint, url string")
    found = {r.page_id - 600: r for r in judge_urls(pages, rules).collect()}
    assert len(found) == 609
    assert (found[0].host, found[0].path, found[0].rule, found[0].verdict) == ("a.example.net", "/en/x", "example.net/en/", "allow")
    assert [found[i].rule for i in range(1, 7)] == [None, None, None, None, "org/fr/", None]
    assert found[3].host == found[4].path == ""
    assert (found[7].verdict, found[8].verdict) == ("allow", "block")
    assert judge_urls(pages.limit(0), rules).count() == 0


def test_language_scores_prefer_the_target(spark):
    pick = random.Random(3)
    plain, wanted = VOCABULARY[:60], VOCABULARY[60:120]
    rows = [(i, " ".join(pick.choices(wanted if i % 4 == 0 else plain, k=60)), "", "") for i in range(400)]
    rows += [(1000, None, "", ""), (1001, "", "", "")]
    target = spark.createDataFrame([(i,) for i in range(0, 200, 4)] + [(None,)], "doc_id bigint")
    found = {r.doc_id: r for r in score_language(table(spark, rows), target).collect()}
    held_out = [found[i] for i in range(200, 400)]
    assert max(r.difference for r in held_out if r.doc_id % 4 == 0) < min(r.difference for r in held_out if r.doc_id % 4)
    assert found[1000].n_words == found[1001].difference == 0
    assert score_language(table(spark, []), target).count() == 0


@pytest.mark.parametrize("frequent", [0.0, 0.004, 2.0])
def test_language_scores_know_every_word_seen_twice(spark, monkeypatch, frequent):
    """Losses equal those of the plain formula, however many terms are looked up by a join."""
    monkeypatch.setattr(language_scores, "FREQUENT_WORD", frequent)
    monkeypatch.setattr(language_scores, "FREQUENT_PAIR", frequent)
    pick = random.Random(80)
    texts = [[VOCABULARY[int(pick.paretovariate(0.7)) % 900] for _ in range(pick.randint(1, 60))] for _ in range(120)]
    rows = [(i, " ".join(text), "", "") for i, text in enumerate(texts)]
    target = spark.createDataFrame([(i,) for i in range(0, 120, 3)], "doc_id bigint")
    found = score_language(table(spark, rows + rows[:1]), target).collect()
    assert sorted(r.doc_id for r in found) == [0, *range(120)]

    texts.append(texts[0])
    wanted = [text for i, text in enumerate(texts) if i % 3 == 0]
    everywhere = Counter(w for text in texts for w in text)
    pairs = Counter(p for text in texts for p in zip(text, text[1:]))
    known = {w for w, n in everywhere.items() if n > 1}
    size = sum(map(len, wanted))
    for name, part, scale in (("background_loss", texts, size / everywhere.total()), ("target_loss", wanted, 1)):
        words = Counter(w if w in known else None for text in part for w in text)
        followed = Counter(p for text in part for p in zip(text, text[1:]) if pairs[p] > 1)
        for r in found:
            loss, last = 0, None
            for w in texts[r.doc_id]:
                chance = (words[w if w in known else None] * scale + 1) / (size + len(known) + 1)
                before = words[last] * scale if last in known else 0
                loss -= np.log((followed[last, w] * scale + 20 * chance) / (before + 20))
                last = w
            assert r[name] == pytest.approx(loss / r.n_words)


def test_repeated_runs_of_lines_go_and_first_ones_stay(spark):
    run = [prose(20, 30 + i) for i in range(4)]
    rows = [(1, "\n".join(["start", *run, "end"]), "", ""), (2, "\n".join(["x", "", *run[:3], "mine"]), "", ""),
            (3, "\n".join(run[:2] + ["only forty words repeat"]), "", ""), (4, None, "", ""), (5, "", "", ""),
            (6, "\n".join([prose(60, 40), "between", prose(60, 40)]), "", ""), (7, prose(70, 41), "", ""), (8, prose(70, 41), "", "")]
    found = {r.doc_id: (r.text, r.removed_lines) for r in drop_repeated_lines(table(spark, rows)).collect()}
    same = {r[0]: (r[1], 0) for r in rows}
    assert found == same | {2: ("x\n\nmine", 3), 6: (prose(60, 40) + "\nbetween", 1), 8: ("", 1)}


def test_runs_repeated_back_to_back_keep_their_first_occurrence(spark):
    line, block = prose(10, 50), [prose(20, 51 + i) for i in range(3)]
    rows = [(1, "\n".join([line] * 1000), "", ""), (2, "\n".join(["start", *block * 4, "end"]), "", "")]
    found = {r.doc_id: (r.text, r.removed_lines) for r in drop_repeated_lines(table(spark, rows)).collect()}
    assert found == {1: ("\n".join([line] * 5), 995), 2: ("\n".join(["start", *block, "end"]), 9)}


def repeated_by_brute_force(texts, least_words):
    """For each text, the lines of all runs with enough words that also stand earlier without overlapping them."""
    runs, gone = {}, [set() for _ in texts]
    for t, lines in enumerate(texts):
        for a in range(len(lines)):
            for b in range(a + 1, len(lines) + 1):
                if sum(len(line.split()) for line in lines[a:b]) >= least_words:
                    kept, end = runs.setdefault(tuple(lines[a:b]), (t, b))
                    gone[t].update(range(max(a, end) if kept == t else a, b) if (kept, end) != (t, b) else ())
    return gone


def test_repeated_runs_go_up_to_their_ends(spark):
    long, short = prose(60, 60), [prose(10, 61 + i) for i in range(3)]
    rows = [(i, "\n".join([f"start {i}", long, *short, f"end {i}"]), "", "") for i in range(2)]
    found = {r.doc_id: r.text for r in drop_repeated_lines(table(spark, rows)).collect()}
    assert found == {0: rows[0][1], 1: "start 1\nend 1"}

    pick = random.Random(70)
    lines = [prose(n, 71 + n) for n in (1, 2, 3, 5, 8, 13)]
    texts = [pick.choices(lines, k=pick.randint(1, 9)) for _ in range(150)]
    docs = table(spark, [(i, "\n".join(text), "", "") for i, text in enumerate(texts)])
    found = {r.doc_id: r.text for r in drop_repeated_lines(docs, least_words=12).collect()}
    for i, gone in enumerate(repeated_by_brute_force(texts, 12)):
        assert found[i] == "\n".join(line for n, line in enumerate(texts[i]) if n not in gone)
