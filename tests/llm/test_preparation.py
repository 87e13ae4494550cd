"""Packing, mixing, sharding, archives, personal data and toxicity over made-up rows."""

from __future__ import annotations

import gzip
import hashlib
import os
import random
import re
import zlib
from array import array

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from switchyard.llm import privacy, warc
from switchyard.llm.mixing import mix_sources, mixed_documents
from switchyard.llm.packing import pack
from switchyard.llm.privacy import KINDS, personal_data, revealing_terms, sanitised, span_list
from switchyard.llm.queries import ranks_path
from switchyard.llm.sharding import shard_documents, write_shards
from switchyard.llm.toxicity import chain_from_labels, drop_toxic, toxicity
from tests.llm.test_duplicates import SCHEMA, frame, words


def test_pieces_hold_the_tokenizers_ids_and_fill_sequences(spark):
    texts = [words(i, 12 * i) for i in range(60)] + [None, "", "it's 12½ ②　\x1c x  \n\n", "<|endoftext|>", "one " * 5000]
    docs = frame(spark, list(enumerate(texts)) + [(0, texts[0])])
    rows = pack(docs, ranks_path(), capacity=1024, end_id=2).collect()
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    tokenizer.encode_special_tokens = True
    pieces = {(r["doc_id"], r["piece"]): r for r in rows}
    for doc_id, text in enumerate(texts):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        at = piece = 0
        while at < len(ids):
            r = pieces[doc_id, piece]
            assert r["start"] == at and (r["length"] == 1024 or piece == 0)
            assert r["ids_crc32"] == zlib.crc32(array("I", ids[at : at + r["length"]]).tobytes())
            at, piece = at + r["length"], piece + 1
        assert at == len(ids)
    sequences = {}
    for r in rows:
        sequences.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    for placed in sequences.values():
        placed.sort()
        assert [o for o, _ in placed] == [sum(n for _, n in placed[:i]) for i in range(len(placed))]
        assert sum(n for _, n in placed) <= 1024
    assert len(sequences) <= sum(r["length"] for r in rows) / 1024 + 2


def test_the_mix_meets_its_targets(spark):
    made = random.Random(1)
    rows = [(i, words(i, made.randint(1, 80)), made.choice(["a", "a", "a", "b", "é", None])) for i in range(600)]
    rows += [(700, None, "a"), (701, "", "empty"), (702, words(9, 4), "tiny"), (703, words(8, 3000), "a")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").withColumns(
        {c: F.lit("x") for c in ("target", "block", "shard", "draw")})
    got = {r["doc_id"]: r for r in mix_sources(docs).collect()}
    sizes = {i: len((t or "").encode().split()) for i, t, _ in rows}
    assert {i: r["size"] for i, r in got.items()} == sizes
    total = {s: sum(sizes[i] for i, _, x in rows if x == s) for _, _, s in rows}
    left, open_sources, target = float(sum(total.values())), sorted(total, key=lambda s: (s is None, s)), {}
    weights = {s: (5, 2, 1)[i % 3] for i, s in enumerate(open_sources)}
    while open_sources:
        share = left / sum(weights[s] for s in open_sources)
        full = [s for s in open_sources if share * weights[s] > 3 * total[s]]
        for s in full or open_sources:
            target[s] = 3.0 * total[s] if full else share * weights[s]
            left -= target[s]
            open_sources = [x for x in open_sources if x != s]
    for _, _, source in rows:
        of_source = [got[i] for i, _, s in rows if s == source]
        assert of_source[0]["target"] == pytest.approx(target[source])
        assert sum(r["taken"] for r in of_source) == pytest.approx(target[source], rel=0.03, abs=2)
    assert all(r["taken"] <= 3 * r["size"] and len(r["shards"]) == r["copies"] for r in got.values())
    again = {r["doc_id"]: r["shards"] for r in mix_sources(docs.repartition(7)).collect()}
    assert again == {i: r["shards"] for i, r in got.items()}
    mixed = mixed_documents(docs)
    assert mixed.columns == docs.columns
    assert mixed.count() == sum(r["copies"] for r in got.values())


def test_shards_stay_within_their_limit_and_only_split_when_over(spark, tmp_path):
    rows = [(i, "x" * (i % 50)) for i in range(2000)] + [(3000, "y" * 5000), (3001, None)]
    docs = frame(spark, rows)
    got = shard_documents(docs, max_bytes=1000).collect()
    assert {r["doc_id"]: r["n_bytes"] for r in got} == {i: len(t or "") for i, t in rows}
    held = {}
    for r in got:
        held[r["shard"]] = held.get(r["shard"], 0) + r["n_bytes"]
    assert all(n <= 1000 or len(s) == 63 for s, n in held.items())
    for shard in held:
        if shard:  # its parent was too large, or it would not have split
            assert sum(n for s, n in held.items() if s.startswith(shard[:-1])) > 1000
    write_shards(docs.withColumn("depth", docs["doc_id"]), str(tmp_path / "shards"), max_bytes=1000)
    stored = spark.read.parquet(str(tmp_path / "shards")).where("depth = doc_id")
    assert stored.count() == len(rows) and stored.select("shard").distinct().count() == len(held)


def test_archives_return_every_page(spark, tmp_path):
    big = "<p>é</p>" * 200
    pages = [(1, "http://a/1", big), (2, "http://a/2", big), (3, None, "small"), (4, "http://a/ 4\r\nX: y", "small"),
             (5, "u", None), (6, "u", "WARC/1.1\r\n\r\nfake\r\n\r\n" * 90), (None, "u", big)]
    warc.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string"), str(tmp_path / "w"))
    rows = {r["page_id"]: r for r in warc.read_archives(spark, str(tmp_path / "w")).withColumns(
        {"page_id": warc.page_of(F.col("record_id")), "refers": warc.page_of(F.col("refers_to"))}).collect()}
    assert len(rows) == len(pages) and all(r["problem"] is None for r in rows.values())
    for page_id, _, html in pages:
        data = (html or "").encode()
        assert rows[page_id]["payload_bytes"] == len(data)
        assert rows[page_id]["payload_digest"] == "sha1:" + hashlib.sha1(data).hexdigest()
        revisit = html == big and page_id != 2
        assert (rows[page_id]["record_type"], rows[page_id]["refers"]) == (("revisit", 2) if revisit else ("response", None))
        assert bytes(rows[page_id]["payload"]) == (b"" if revisit else data)
    small = warc.read_archives(spark, str(tmp_path / "w"), portion_bytes=10).select("record_id", "payload")
    assert sorted(map(str, small.collect())) == sorted(str(r) for r in warc.read_archives(spark, str(tmp_path / "w")).select("record_id", "payload").collect())
    assert warc.read_archives(spark, str(tmp_path / "w"), payloads=False).where("payload is null and payload_bytes is not null").count() == len(pages)


def test_an_empty_table_gives_archives_without_records(spark, tmp_path):
    warc.write_archives(spark.createDataFrame([], "page_id long, url string, html string"), str(tmp_path / "w"))
    assert warc.read_archives(spark, str(tmp_path / "w")).count() == 0


def test_damaged_archives_give_back_their_other_records():
    def record(body: bytes) -> bytes:
        digest = hashlib.sha1(body).hexdigest()
        return (f"WARC/1.0\r\nWARC-Type: resource\r\nWARC-Payload-Digest: sha1:{digest}\r\n"
                f"Content-Length: {len(body)}\r\n\r\n").encode() + body + b"\r\n\r\n"

    good = [record(b"one"), record(b"two"), record(b"three")]
    # Deliberately corrupted: a changed body, a record cut short, and noise in between.
    for broken in (good[1].replace(b"two", b"twx"), good[1][:40], b"noise " * 9, good[1].replace(b"Length: 3", b"Length: 9999")):
        found = list(warc.salvage(good[0] + broken + good[2]))
        assert [r.payload for r in found if r.headers] == [b"one", b"three"]
        assert [(r.start, r.end) for r in found if r.headers is None] == [(len(good[0]), len(good[0]) + len(broken))]
    members = [gzip.compress(r) for r in good]
    damaged = members[1][:-6] + b"\0" * 6
    found = list(warc.salvage(members[0] + damaged + members[2]))
    assert [r.payload for r in found if r.headers] == [b"one", b"three"]
    assert [(r.start, r.end) for r in found if not r.headers] == [(len(members[0]), len(members[0]) + len(damaged))]
    assert list(warc.salvage(b"")) == []


# Plain statements of what counts as personal data.
PLAIN = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
         "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def luhn(digits: str) -> bool:
    return sum(int(c) if i % 2 == 0 else sum(divmod(2 * int(c), 10)) for i, c in enumerate(reversed(digits))) % 10 == 0


def plain_spans(text: str) -> str:
    found = []
    for kind in KINDS:
        for m in re.finditer(PLAIN[kind], text or ""):
            digits = re.sub("[^0-9]", "", m[0])
            if {"email": True, "ip": kind != "ip" or all(int(p) <= 255 for p in m[0].split(".")),
                    "card": 13 <= len(digits) <= 19 and luhn(digits), "phone": 9 <= len(digits) <= 15}[kind]:
                found.append(f"{kind}:{m.start()}:{m.end()}")
    return ",".join(found)


def test_personal_data_equals_plain_patterns(spark):
    made = random.Random(8)  # made-up addresses and numbers
    parts = ["a@b.c", "_d@e.f", "@", "1.2.3.4", ".5.6", "999.1.1.1", "4111 1111-1111 1111", "4111111111111112", "+1 (974) 555-3436",
             "+", " ", "é", "𝒳", "x", "-", "7", "\n", "q.r@s-t.u.v"]
    rows = [(i, "".join(made.choice(parts) for _ in range(made.randint(0, 40)))) for i in range(300)]
    rows += [(400, None), (401, "9" * 50_000), (402, "a" * 50_000 + "@b.c")]
    got = personal_data(frame(spark, rows)).select("doc_id", span_list(F.col("base_spans"))).collect()
    assert dict(map(tuple, got)) == {i: plain_spans(t) for i, t in rows}


def test_terms_that_give_a_value_away_are_found_and_removed(spark):
    # Made-up: the same nickname stands by one address in different passages, and common words by everything.
    told = [(i, f"the {words(i, 3)} Zorblax wrote from z@mail.test the {words(90 + i, 3)}") for i in range(4)]
    rest = [(10 + i, f"the {words(50 + i, 9)} wrote from u{i}@mail.test the end") for i in range(40)]
    docs = frame(spark, told + rest + [(99, "the end")])
    found = personal_data(docs)
    terms = {r["doc_id"]: r["terms"] for r in found.select("doc_id", F.filter("spans", lambda s: s["kind_no"] == len(KINDS)).alias("terms")).collect()}
    texts = dict(told + rest)
    assert all([texts[i][s["start"] : s["end"]] for s in terms[i]] == ["Zorblax"] for i, _ in told)
    assert not any(terms[i] for i, _ in rest)
    clean = docs.join(found, "doc_id").select("doc_id", sanitised(F.col("text"), F.col("spans"))).collect()
    assert all("Zorblax" not in t and "@" not in t and "[EMAIL]" in t for i, t in clean if i != 99)


def test_revealing_terms_are_found_far_from_a_value_and_removed_everywhere(spark):
    # Made-up: a nickname stands far from its address, and also in a text without the address.
    told = [(i, f"Zorblax {words(i, 60)} wrote from z@mail.test {words(90 + i, 30)}") for i in range(4)]
    alone = [(8, f"{words(200, 9)} zorblax {words(201, 9)}, Zorblax and éZorblax@mail.test")]
    rest = [(10 + i, f"{words(50 + i, 9)} wrote from u{i}@mail.test") for i in range(100)]
    docs = frame(spark, told + alone + rest)
    found = personal_data(docs)
    clean = dict(map(tuple, docs.join(found, "doc_id").select("doc_id", sanitised(F.col("text"), F.col("spans"))).collect()))
    assert not [i for i, text in clean.items() if "zorblax" in text.lower() or "@" in text]
    assert all(clean[i].endswith("wrote from [EMAIL]") and text.startswith(clean[i][:20]) for i, text in rest)


def test_only_texts_with_personal_data_are_moved_to_meet_the_values(spark, monkeypatch):
    """Made-up texts: one address that comes again, one row that comes twice, a null text and a null id."""
    given = []
    monkeypatch.setattr(privacy, "revealing_terms", lambda *tables: given.append(tables[-1]) or revealing_terms(*tables))
    held = [(i, f"{words(i, 9)} Zorblax wrote from z@mail.test") for i in (1, 1, 2, None)]
    rest = [(i, words(i, 30)) for i in range(10, 40)] + [(50, None), (51, "")]
    found = {r["doc_id"]: (r["n_email"], len(r["spans"])) for r in personal_data(frame(spark, held + rest)).collect()}
    assert sorted(r["text"] for r in given[0].collect()) == sorted(text for _, text in held)
    assert found == {i: (1, 4) for i in (1, 2, None)} | {i: (0, 0) for i, _ in rest}


def test_toxicity_is_learned_from_labels(spark):
    made = random.Random(4)
    # Made-up documents; the toxic ones use an insult or an invented slur.
    rows = [(i, words(i, 40) + (" you " + made.choice(["idiot", "trash", "grumblot"]) if i % 5 == 0 else "")) for i in range(800)]
    rows += [(900, None), (901, "")]
    docs = frame(spark, rows).selectExpr("*", "'own' as label")
    labels = spark.createDataFrame([(i, int(i % 5 == 0)) for i in range(400)] + [(500, None)], "doc_id long, toxic int")
    chain = chain_from_labels(docs, labels)
    rejected = {r["doc_id"] for r in toxicity(docs, chain).where("rejected").collect()}
    toxic = {i for i in range(400, 800) if i % 5 == 0}
    assert len(rejected & toxic) >= 0.95 * len(toxic) and not {i for i in rejected if i % 5 or i >= 800}
    kept = drop_toxic(docs, chain)
    assert kept.columns == docs.columns and kept.count() == len(rows) - len(rejected)
    unlabelled = chain_from_labels(docs, labels.limit(0))
    assert toxicity(docs, unlabelled).where("rejected").count() == 0


def test_empty_tables_give_no_rows(spark, tmp_path):
    docs = spark.createDataFrame([], SCHEMA + ", source string")
    for result in (pack(docs, ranks_path()), mix_sources(docs), mixed_documents(docs), shard_documents(docs), personal_data(docs)):
        assert result.count() == 0


def test_rare_words_of_a_long_text_are_not_toxic(spark):
    # Made-up documents; an invented slur has many forms and stands by chance in long clean texts, too.
    def text(i):
        if i % 5 == 0:
            return f"grublo{'abcdefgh'[i % 8]} plain words here " * 4
        return f"plain words here number {'xyz'[i % 3]} " * 200 + f"grublo{'abcdefgh'[i % 8]}"

    docs = spark.createDataFrame([(i, text(i)) for i in range(300)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 5 == 0)) for i in range(150)], "doc_id long, toxic int")
    rejected = {r["doc_id"] for r in toxicity(docs, chain_from_labels(docs, labels)).where("rejected").collect()}
    assert rejected == set(range(0, 300, 5))
