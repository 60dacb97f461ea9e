"""Response documents: lookup order, counts, paging and the JSON round trip."""

from __future__ import annotations

import json

from pyspark.sql import functions as F

from starboard.operators import documents
from starboard.plans import reviews as jobs


def _as_plain(row):
    return json.loads(json.dumps(row.asDict(recursive=True), default=str))


def test_product_documents_follow_lookup_order_and_counts(spark, sf_mid):
    docs = {r["product_id"]: r for r in jobs.product_documents(spark, sf_mid).collect()}
    totals = {
        r["product_id"]: r["review_count"]
        for r in jobs.product_review_counts(spark, sf_mid).where(F.col("star_rating").isNull()).collect()
    }
    assert {p: d["count"] for p, d in docs.items()} == totals
    for d in docs.values():
        keys = [(-r["rating"], r["id"]) for r in d["reviews"]]
        assert keys == sorted(keys)


def test_pages_reassemble_the_documents(spark, sf_mid):
    docs = {r["product_id"]: [x["id"] for x in r["reviews"]] for r in jobs.product_documents(spark, sf_mid).collect()}
    pages = jobs.product_document_pages(spark, sf_mid, page_size=7).collect()
    joined = {}
    for r in sorted(pages, key=lambda r: (r["product_id"], r["page"])):
        assert len(r["reviews"]) <= 7
        joined.setdefault(r["product_id"], []).extend(x["id"] for x in r["reviews"])
        assert r["total"] == len(docs[r["product_id"]])
    assert joined == docs


def test_json_payload_round_trips(spark, sf_mid):
    docs = jobs.product_documents(spark, sf_mid)
    payloads = documents.documents_to_json(docs, "product_id", "product")
    back = documents.documents_from_json(payloads, docs.schema.simpleString())
    original = {("product:" + r["product_id"]): _as_plain(r) for r in docs.collect()}
    parsed = {r["cache_key"]: _as_plain(r.asDict() and r) for r in back.collect()}
    for key, doc in original.items():
        assert {k: v for k, v in parsed[key].items() if k != "cache_key"} == doc
    sample = payloads.where(F.col("payload").contains('"body":null')).limit(1).collect()
    assert sample, "a null body must be written as JSON null"


def test_customer_documents_newest_first(spark, sf_mid):
    stored = {}
    for r in jobs.reviews_by_customer(spark, sf_mid).collect():
        stored.setdefault(r["customer_id"], []).append((r["review_date"], r["review_id"]))
    for d in jobs.customer_documents(spark, sf_mid).collect():
        order = sorted(stored[d["customer_id"]], key=lambda t: (-t[0].toordinal(), t[1]))
        assert [x["id"] for x in d["reviews"]] == [rid for _, rid in order]
        assert d["count"] == len(order)
