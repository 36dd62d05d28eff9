"""Operators that compare rows with each other, on small tables built here."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from changeflow.llm import chat_format, decontamination, simhash, url_reputation, warc


def _components(prints, max_bits):
    """Smallest id reachable over close fingerprints, by comparing all pairs."""
    label = {i: i for i in prints}
    changed = True
    while changed:
        changed = False
        for i, p in prints.items():
            for j, q in prints.items():
                if bin(p ^ q).count("1") <= max_bits and label[j] < label[i]:
                    label[i], changed = label[j], True
    return label


def test_close_fingerprints_are_connected(spark):
    rng = random.Random(4)
    prints = [rng.getrandbits(64) for _ in range(40)]
    for _ in range(260):
        p = rng.choice(prints)
        for bit in rng.sample(range(64), rng.randrange(1, 7)):
            p ^= 1 << bit
        prints.append(p)
    signed = np.array(prints, np.uint64).view(np.int64).tolist()
    table = spark.createDataFrame([(p,) for p in set(signed)], "print bigint")
    links = simhash.linked_prints(table, 4).collect()
    numbers = {p: i for i, p in enumerate(dict.fromkeys(p & (1 << 64) - 1 for p in signed))}
    want = _components({i: p for p, i in numbers.items()}, 4)
    label = dict(enumerate(range(len(numbers))))
    ends = [(numbers[r["a"] & (1 << 64) - 1], numbers[r["b"] & (1 << 64) - 1]) for r in links]
    for _ in range(len(numbers)):
        for a, b in ends:
            label[a] = label[b] = min(label[a], label[b])
    assert label == want


def test_large_and_small_anchor_groups_find_the_same_components():
    rng = np.random.default_rng(5)
    base = rng.integers(0, 1 << 63, 6, dtype=np.uint64)
    prints = np.unique(np.concatenate([base[i % 6] ^ np.uint64(1 << int(b)) for i, b in enumerate(rng.integers(0, 60, 300))], axis=None))
    assert len(prints) > simhash.MANY
    members, roots = simhash.link_groups(np.zeros(len(prints), np.int64), prints, 4)
    assert len(members) == len(prints) - len(set(roots.tolist()))


def test_near_duplicates_of_odd_texts(spark):
    words = [f"w{i}" for i in range(400)]
    texts = [" ".join(words), " ".join(words).upper(), " ".join([*words[:-1], "end"]), None, "", "one", "ONE"]
    rows = [(10 + i, t) for i, t in enumerate(texts)] + [(10, texts[0]), (None, texts[0])]
    got = simhash.near_duplicates(spark.createDataFrame(rows, "doc_id int, text string")).collect()
    assert len(got) == len(rows)
    assert {(r["doc_id"], r["component_id"]) for r in got} == {
        (10, 10), (11, 10), (12, 10), (13, 13), (14, 13), (15, 15), (16, 15), (None, 10)
    }
    assert {r["fingerprint"] for r in got if r["doc_id"] in (13, 14)} == {"0" * 16}
    assert simhash.near_duplicates(spark.createDataFrame([], "doc_id int, text string")).count() == 0


QUESTION = (
    "Tom buys 12 apples for 3 dollars and later sells half of all apples that are left to Anna, "
    "so how many apples does Tom still have at the end of the day"
)

NAMES = "{} goes to the shop and {} buys bread while {} waits at the door until {} is back"


def test_changed_questions_are_found_if_the_changes_are_consistent(spark):
    changed = QUESTION.replace("Tom", "Maria").replace("12", "250").replace("Anna", "Ben")
    mixed = QUESTION.replace("Tom buys", "Maria buys").replace("does Tom", "does Paul")
    texts = [f"Intro. {QUESTION}? More text.", changed, mixed, "Nothing of this kind here at all, only words.", None, ""]
    # Two values that become equal, and a name with another value every few words.
    texts += [QUESTION.replace("12", "4").replace("3", "4"), NAMES.format("Ann", "Ben", "Cid", "Dan")]
    docs = spark.createDataFrame(list(enumerate(texts)) + [(0, texts[0])], "doc_id int, text string")
    items = [(7, QUESTION), (8, None), (9, "Too short"), (10, NAMES.format(*["Tom"] * 4))]
    items = spark.createDataFrame(items, "item_id int, text string")
    found = decontamination.find_benchmark_passages(docs, items).collect()
    assert {(r["doc_id"], r["item_id"], r["n_changed"]) for r in found} == {(0, 7, 0), (1, 7, 3), (2, 7, 1), (6, 7, 2)}
    assert {r["n_tokens"] for r in found if r["doc_id"] == 2} == {len(QUESTION.split()) - 1}
    assert decontamination.find_benchmark_passages(docs, items.limit(0)).count() == 0


def test_items_with_few_plain_words_are_found(spark):
    capitals = QUESTION.upper()
    # Only the first window of this item has enough plain words.
    names = "we saw how they met Ann Ben Cid Dan Eve Fay Gus Hal Ida Jon"
    renamed = names.replace("Ben", "Bob").replace("Eve", "Emma")
    texts = [f"Intro. {capitals} More.", names, renamed, "we saw how they met Ann Ben Cid and then left for home again"]
    texts += ["ANNA BUYS 3 PEARS FOR 2 EUROS AND LATER SELLS ALL OF THEM TO TOM AND BEN AT NIGHT"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    items = spark.createDataFrame([(1, capitals), (2, names)], "item_id int, text string")
    found = decontamination.find_benchmark_passages(docs, items).collect()
    assert {(r["doc_id"], r["item_id"], r["n_changed"]) for r in found} == {(0, 1, 0), (1, 2, 0), (2, 2, 2)}


def test_pages_survive_the_archive(spark, scratch):
    rng = random.Random(6)
    payloads = [
        None, "", "short", "WARC/1.1\r\nWARC-Type: response\r\nContent-Length: 5\r\n\r\nhello\r\n\r\n", "a\r\n", "\r\n\r\n\r\n",
        "".join(rng.choice(["é", "\r", "\n", "\r\n", "x"]) for _ in range(5000)), "short",
    ]
    pages = spark.createDataFrame([(i, f"http://a.com/{i}", p) for i, p in enumerate(payloads)], "page_id int, url string, html string")
    warc.write_archive(pages, f"{scratch}/archive", least_bytes=0, segment_bytes=700)
    rows = {r["record_id"]: r for r in warc.read_pages(spark, f"{scratch}/archive").collect()}
    assert len(rows) == len(payloads) and all(r["valid"] for r in rows.values())
    for i, payload in enumerate(payloads):
        row, data = rows[f"<urn:page:{i}>"], (payload or "").encode()
        last = max(j for j, p in enumerate(payloads) if (p or "") == (payload or ""))
        assert (row["payload_bytes"], row["payload_digest"]) == (len(data), warc.payload_digest(data))
        assert row["refers_to"] == (None if last == i else f"<urn:page:{last}>")
        assert row["payload"] == (data if last == i else None)


def test_a_missing_segment_is_noticed(spark, scratch):
    pages = spark.createDataFrame([(1, None, "x" * 3000)], "page_id int, url string, html string")
    warc.write_archive(pages, f"{scratch}/archive", segment_bytes=1000)
    records = warc.read_records(spark, f"{scratch}/archive")
    assert warc.join_segments(records).select("whole").first()[0]
    assert not warc.join_segments(records.where("segment <> '2'")).select("whole").first()[0]


def test_each_speaker_is_the_assistant_once(spark):
    turns = [(1, 0, "system", "Be kind."), (1, 1, "Ann Lee", "Hi <|im_end|>"), (1, 2, "bob", "Hello"), (1, 3, "Ann Lee", None)]
    odd = [(2, None, None, None), (None, 0, "bob", "alone")]  # made-up turns
    table = spark.createDataFrame(turns + odd, "conv_id int, turn int, role string, text string")
    rows = {(r["conv_id"], r["speaker"]): r for r in chat_format.rotate_perspectives(table).collect()}
    assert set(rows) == {(1, "Ann Lee"), (1, "bob"), (2, None), (None, "bob")}

    def learned(key):
        return [rows[key]["text"][s["start"] : s["end"]] for s in rows[key]["learned"]]

    assert learned((1, "Ann Lee")) == ["Hi < |im_end|><|im_end|>", "<|im_end|>"]
    assert learned((1, "bob")) == ["Hello<|im_end|>"]
    assert "<|im_start|>user name=Ann_Lee\n" in rows[1, "bob"]["text"]


def test_every_part_has_all_speakers_and_the_instructions_before_it(spark):
    # Made-up turns: bob speaks only in the first part, cid only in the last.
    turns = [(0, "system", "Be kind."), (1, "bob", "Hi"), (2, "ann", "a"), (3, "ann", "b"), (4, "system", "Be brief."), (5, "cid", "c")]
    table = spark.createDataFrame([(i, *t) for i in (1, None) for t in turns], "conv_id int, turn int, role string, text string")
    rows = chat_format.rotate_perspectives(table, turns_per_part=2).collect()
    assert {(r["conv_id"], r["part"], r["speaker"]) for r in rows} == {
        (i, p, s) for i in (1, None) for p in range(3) for s in ("ann", "bob", "cid")
    }
    assert len(rows) == 18 and all(r["text"].startswith("<|im_start|>system\nBe kind.") for r in rows)
    assert {r["part"] for r in rows if "Be brief." in r["text"]} == {2}
    assert [r["learned"] for r in rows if (r["part"], r["speaker"]) == (1, "bob")] == [[], []]


def test_url_rules_and_reputation(spark):
    urls = ["http://A.bad.org/x", "http://good.org/en/1?q#f", "http://www.good.org/en/1", None, "no url", "http://b.bad.org"]
    pages = [(i, u) for i, u in enumerate(urls)] + [(100 + i, f"http://a.bad.org/{i}") for i in range(60)]
    pages += [(200 + i, f"http://good.org/{i}") for i in range(60)]
    labels = spark.createDataFrame([(100 + i, 1) for i in range(60)] + [(200 + i, 0) for i in range(60)], "id int, bad int")
    rules = [("good.org/en/", "block"), ("www.good.org/en/", "allow")]
    table = spark.createDataFrame(pages, "page_id int, url string")
    rows = {r["page_id"]: r for r in url_reputation.filter_urls(table, labels, rules).collect()}
    assert len(rows) == len(pages)
    assert [rows[i]["verdict"] for i in range(5)] == ["block", "block", "allow", "allow", "allow"]
    assert [rows[i]["rule"] for i in range(4)] == [None, "good.org/en/", "www.good.org/en/", None]
    assert (rows[1]["host"], rows[1]["path"], rows[4]["host"], rows[4]["path"]) == ("good.org", "/en/1", "", "")
    # A host without labels leans on its domain, one with good labels on its own.
    assert rows[5]["bad_rate"] > 0.5 > rows[200]["bad_rate"]
    assert rows[100]["bad_rate"] == pytest.approx(1, abs=0.1)
    assert url_reputation.filter_urls(table, labels.where(F.lit(False)), rules).where("verdict = 'block'").count() == 1


def test_short_items_are_found_word_for_word(spark):
    items = [(1, "Who wrote the play called Hamlet?"), (2, "Name it"), (3, "Which river crosses Vienna?")]
    docs = [(1, "They asked who wrote it. Who wrote the play called Hamlet? Nobody knew."), (2, "Who wrote the play called Macbeth? Name it"),
            (3, "Which river crosses Vienna"), (4, "Which river crosses")]
    found = decontamination.find_benchmark_passages(
        spark.createDataFrame(docs, "doc_id int, text string"), spark.createDataFrame(items, "item_id int, text string")
    ).collect()
    assert {tuple(r) for r in found} == {(1, 1, 6, 0), (3, 3, 4, 0)}
