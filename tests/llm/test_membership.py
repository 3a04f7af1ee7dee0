"""The bitmap filter keeps every member and leaves out almost all other rows."""

from driverlens.llm.membership import likely_members, without_ids


def test_members_pass_and_others_do_not(spark):
    rows = spark.range(200_000).selectExpr("if(id = 0, null, id) as doc_id")
    ids = rows.where("doc_id % 100 = 7")
    found = {r.doc_id for r in likely_members(rows, ids, "doc_id").collect()}
    members = {r.doc_id for r in ids.collect()}
    assert members <= found and len(found) < len(members) + 200
    assert likely_members(rows, ids.limit(0), "doc_id").isEmpty()
    rest = [r.doc_id for r in without_ids(rows, ids, "doc_id").collect()]
    assert len(rest) == 200_000 - len(members) and not members & set(rest) and None in rest
