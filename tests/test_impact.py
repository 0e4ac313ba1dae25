"""The impact of single rules against deleting each one in turn."""

from dataclasses import replace

from jobleads import rules as R
from jobleads.operators import qualify as Q
from jobleads.plans import impact
from jobleads.sources import tables as TB


def test_impact_equals_deleting_each_entry(spark, data_root):
    postings = TB.read_table(spark, f"{data_root}/odd", "job_postings").cache()
    rules = replace(
        R.DEFAULT_RULES, non_core_terms=("support engineer", "sales"), hard_restriction_patterns=(r"\bhybrid\b", r"\bus only\b", r"\bmust be based in\b"),
        restricted_places=("germany", "united states"), agency_terms=("staffing", "recruiting"), anonymous_terms=("confidential",))
    leads = lambda using: {r.item_seq for r in Q.featurize_passing(postings, rules=using).select("item_seq").collect()}
    now = leads(rules)
    found = impact.rule_impact_from(postings, rules=rules).collect()
    assert len(found) == 10
    for r in found:
        name = impact.REJECTING_LISTS[r.rule_list]
        entries = getattr(rules, name)
        assert r.term == entries[r.position - 1]
        without = replace(rules, **{name: entries[: r.position - 1] + entries[r.position :]})
        assert r.released == len(leads(without) - now), r
    assert sum(r.released for r in found) > 0


def test_every_entry_is_reported(spark, small_folder):
    found = {(r.rule_list, r.position): r for r in impact.rule_impact(spark, small_folder).collect()}
    assert len(found) == 200 and all(r.released <= r.hits for r in found.values())
    rows = {r.item_seq: r for r in Q.featurize(TB.job_postings(spark, small_folder)).collect()}.values()
    for i, term in enumerate(R.AGENCY_TERMS, 1):
        assert found["V8", i].hits == sum(term in r.m_company for r in rows)
    for i, term in enumerate(R.NON_CORE_TERMS, 1):
        assert found["V2", i].hits == sum(term in r.m_title for r in rows)
    first = [r.restriction_pattern_pos for r in rows]
    assert all(found["V6", i].hits >= first.count(i) for i in range(1, len(R.HARD_RESTRICTION_PATTERNS) + 1))
