"""The corpus jobs on whole tables, against plain Python versions of what they return."""

import hashlib
import re
import zlib
from collections import Counter, defaultdict

import pytest

from reviewflow.llm import jobs

from .test_jaccard_join import groups_by_definition
from .test_simhash import fingerprint_by_definition

WORD = re.compile(r"[^\x20\x09-\x0D]+")


@pytest.fixture(params=["sf001", "odd"])
def folder(request):
    return request.getfixturevalue(request.param)


def texts_of(spark, folder):
    return {row["doc_id"]: row["text"] or "" for row in jobs.documents(spark, folder).collect()}


def rows_by_id(found):
    rows = {row["doc_id"]: row for row in found.collect()}
    assert len(rows) == found.count()
    return rows


def components(ids, near):
    """The smallest id that each id reaches over the pairs that ``near`` accepts."""
    root = {i: i for i in ids}
    for a in sorted(ids):
        for b in sorted(ids):
            if a < b and root[a] != root[b] and near(a, b):
                low, high = sorted((root[a], root[b]))
                root = {i: low if r == high else r for i, r in root.items()}
    return root


def test_near_duplicates(spark, folder):
    prints = {i: fingerprint_by_definition(text) for i, text in texts_of(spark, folder).items()}
    root = components(prints, lambda a, b: (prints[a] ^ prints[b]).bit_count() <= 2)
    found = rows_by_id(jobs.near_duplicates(spark, folder))
    assert {i: (row["fingerprint"], row["component_id"]) for i, row in found.items()} == {i: (f"{prints[i]:016x}", root[i]) for i in prints}


def test_similar_documents(spark, sf001):
    rows = [(i, text) for i, text in texts_of(spark, sf001).items()]
    assert sorted(map(tuple, jobs.similar_documents(spark, sf001).collect())) == groups_by_definition(rows, 4, 85)


def test_exact_copies(spark, folder):
    texts = texts_of(spark, folder)
    same = defaultdict(list)
    for i, text in texts.items():
        same[text].append(i)
    expected = {
        i: (max(same[text]), len(same[text]), i == max(same[text]), hashlib.sha256(text.encode()).hexdigest()) for i, text in texts.items()
    }
    found = rows_by_id(jobs.exact_copies(spark, folder))
    assert {i: (row["keep_id"], row["group_size"], row["kept"], row["text_sha256"]) for i, row in found.items()} == expected


SECRETS = {
    "assign": (re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A), 2, 6),
    "access": (re.compile(r"AKIA[A-Z0-9]+"), 0, 20),
    "hex": (re.compile(r"[0-9a-f]+"), 0, 24),
}


def test_secrets(spark, folder):
    found = rows_by_id(jobs.secrets(spark, folder))
    for i, text in texts_of(spark, folder).items():
        spans = [
            (match.start(), order, kind, match.end())
            for order, (kind, (pattern, group, least)) in enumerate(SECRETS.items())
            for match in pattern.finditer(text)
            if len(match[group]) >= least
        ]
        counts = Counter(kind for _, _, kind, _ in spans)
        listed = ",".join(f"{kind}:{start}:{end}" for start, _, kind, end in sorted(spans))
        assert [found[i][f"n_{kind}"] for kind in SECRETS] == [counts[kind] for kind in SECRETS]
        assert found[i]["base_sha256"] == hashlib.sha256(listed.encode()).hexdigest()
        assert set(filter(None, listed.split(","))) <= set(found[i]["spans"].split(","))


def test_shards(spark, folder):
    texts, found = texts_of(spark, folder), rows_by_id(jobs.shards(spark, folder))
    slots = defaultdict(list)
    for i, row in found.items():
        assert (row["size"], row["text_crc32"], row["law"]) == (len(texts[i].encode()) + 8, zlib.crc32(texts[i].encode()), "key")
        assert 0 <= row["shard"] < 24 and row["grown_shard"] in (row["shard"], 24)
        slots[row["shard"]].append(row["slot"])
    assert found.keys() == texts.keys()
    assert all(sorted(taken) == list(range(len(taken))) for taken in slots.values())


def test_languages(spark, folder):
    texts, found = texts_of(spark, folder), rows_by_id(jobs.languages(spark, folder))
    known = {row["doc_id"]: row["lang"] for row in jobs.documents(spark, folder).collect()}
    assert found.keys() == texts.keys()
    assert all(row["held_out"] == (zlib.crc32(str(i).encode()) % 4 == 2) and 0 <= row["score"] <= 1 for i, row in found.items())
    assert all((row["lang_pred"] == "und") == (not any(map(str.isalpha, texts[i]))) for i, row in found.items())
    judged = [row["lang_pred"] == known[i] for i, row in found.items() if row["held_out"] and known[i] and row["lang_pred"] != "und"]
    assert sum(judged) >= 0.9 * len(judged)


def test_source_mix(spark, folder):
    texts, found = texts_of(spark, folder), rows_by_id(jobs.source_mix(spark, folder))
    sources = {row["doc_id"]: row["source"] for row in jobs.documents(spark, folder).collect()}
    sizes = {i: len(WORD.findall(text)) for i, text in texts.items()}
    held = Counter()
    for i, size in sizes.items():
        held[sources[i]] += size
    named = sorted(held, key=lambda source: (source is None, source or ""))
    weights = {source: 1 + place % 3 for place, source in enumerate(named)}
    full, targets = set(), {}
    while True:
        free = sum(held.values()) - sum(3 * held[source] for source in full)
        share = free / sum(weights[source] for source in named if source not in full) if len(full) < len(named) else 0
        targets = {source: 3 * held[source] if source in full else weights[source] * share for source in named}
        over = {source for source in named if source not in full and targets[source] > 3 * held[source]}
        if not over:
            break
        full |= over
    assert all((row["size"], row["source_size"]) == (sizes[i], held[sources[i]]) for i, row in found.items())
    assert all(row["target"] == pytest.approx(targets[sources[i]]) and row["taken"] <= 3 * sizes[i] for i, row in found.items())


def test_text_quality(spark, folder):
    found = rows_by_id(jobs.text_quality(spark, folder))
    for i, text in texts_of(spark, folder).items():
        words, lines = WORD.findall(text), Counter(line for line in text.split("\n") if WORD.search(line))
        windows = defaultdict(list)
        for start in range(len(words) - 4):
            windows[tuple(words[start : start + 5])].append(start)
        repeated = len({start + k for starts in windows.values() if len(starts) > 1 for start in starts for k in range(5)})
        failed = len(words) < 10 or 100 * repeated > 20 * len(words)
        expected = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), sum(lines.values()) - len(lines), repeated, failed)
        row = found[i]
        assert tuple(row[n] for n in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed")) == expected
        assert not (failed and row["kept"])


RULES = {"com/": "allow", "example.com/en/": "block", "www.example.com/en/": "allow", "net/es/": "block", "net/fr/": "block"}


def test_url_verdicts(spark, folder):
    pages = {row["page_id"]: row["url"] for row in jobs.read_input(spark, folder, "pages").collect()}
    found = {row["page_id"]: row for row in jobs.url_verdicts(spark, folder).collect()}
    assert found.keys() == pages.keys()
    for i, url in pages.items():
        rest = url.split("://", 1)[1] if url and "://" in url else ""
        host = re.split("[/?#]", rest)[0]
        path = re.split("[?#]", rest[len(host) :])[0]
        host = re.sub("[A-Z]", lambda m: m[0].lower(), host)
        fitting = [rule for rule in RULES if f".{host}".endswith("." + rule.split("/", 1)[0]) and path.startswith("/" + rule.split("/", 1)[1])]
        rule = max(fitting, key=len, default=None)
        assert (found[i]["host"], found[i]["path"], found[i]["rule"]) == (host, path, rule)
        assert found[i]["verdict"] == RULES[rule] if rule else found[i]["verdict"] in ("allow", "block")
