import os
import re
from collections import Counter
from itertools import permutations

from restock.llm import queries


def failures(docs):
    """Each document's set of failed filters, by comparing it with all others."""
    ids = {}
    for r in docs:
        if r.doc_id is not None:
            ids.setdefault(r.text or "", []).append(r.doc_id)
    for r in docs:
        text = r.text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        fails = {"A": len(words) < 100, "B": 100 * len(set(words)) < 80 * len(words),
                 "C": 100 * len(re.findall("[A-Z]", text)) > 10 * len(text), "D": bool(re.search(r"[#$%&*|]", text)),
                 "E": r.doc_id is not None and min(ids[text]) < r.doc_id}
        yield r, {f for f in fails if fails[f]}


def expected(docs, labels):
    good, toxic = ({r.doc_id for r in labels if r[flag] == 1} - {None} for flag in ("quality", "toxic"))
    rows, shapley = {}, Counter()
    for part in {r.lang or "" for r in docs}:
        mine = [(r, failed) for r, failed in failures(docs) if (r.lang or "") == part]
        for order in permutations("ABCDE"):
            left, gone = mine, []
            for step, letter in enumerate(order, 1):
                removed = [d for d in left if letter in d[1]]
                redundant = sum(letter in failed for _, failed in gone)
                left, gone = [d for d in left if letter not in d[1]], gone + removed
                shapley[part, letter] += len(removed)
                rows[part, "".join(order), step] = (len(left), len(removed), redundant, sum(f == {letter} for _, f in mine),
                                                    sum(r.doc_id in good for r, _ in removed), sum(r.doc_id in toxic for r, _ in removed))
    return {(*key, *row, shapley[key[0], key[1][key[2] - 1]]) for key, row in rows.items()}


def test_orders_equal_those_run_one_by_one(spark, odd_dir):
    docs, labels = (spark.read.parquet(f"{odd_dir}/{t}.parquet").collect() for t in ("documents", "labels"))
    assert set(map(tuple, queries.document_filter_audit(spark, odd_dir).collect())) == expected(docs, labels)


def add_files(docs, folder, names):
    """One file for each name, oldest first, with a share of the rows each."""
    for i, name in enumerate(names):
        path = f"{folder}-{name}"
        docs.where(f"pmod(hash(doc_id, text, source), {len(names)}) = {i}").coalesce(1).write.parquet(path)
        part = next(f for f in os.listdir(path) if f.endswith(".parquet"))
        os.link(f"{path}/{part}", f"{folder}/{name}.parquet")
        os.utime(f"{folder}/{name}.parquet", (1_700_000_000 + i, 1_700_000_000 + i))
