"""Stored tables that grow: star keys and months stay as they are. All postings are made up for the tests."""

import datetime as dt

import pytest

from normspark import jobs
from normspark.plans import model as M
from normspark.plans.growing_star import extend_star
from normspark.plans.monthly import arrived_postings, refresh_months, store_months
from normspark.session import run_dir
from normspark.sources.months import current_folders, read_months
from normspark.sources.tables import read_table
from tests.helpers import raw_frame

EARLIER = [
    {"company_name": "Acme", "job_skills": "['sql', 'python']"},
    {"company_name": "Birch", "job_location": "Oslo, Norway", "job_skills": "['sql']", "job_posted_date": "2023-01-20 08:00:00"},
    {"company_name": None, "job_location": None, "job_skills": None, "job_posted_date": None},
]
LATER = [
    EARLIER[0] | {"job_via": "via Other", "job_skills": "['rust']"},  # stored already, now with another skill
    {"company_name": "Aspen", "job_location": "Rome, Italy", "job_skills": "['go', 'sql']", "job_posted_date": "2023-02-03 09:00:00"},
    {"company_name": "Cedar", "job_skills": "['python']", "job_posted_date": "2023-01-10 09:00:00"},
]


def all_rows(spark, paths):
    return {name: sorted(map(tuple, read_table(spark, path).collect()), key=str) for name, path in paths.items()}


def test_star_keys_stay_when_postings_are_added(spark):
    paths = jobs.build_star(spark, raw_frame(spark, EARLIER), run_dir(spark, "test-star"))
    before = all_rows(spark, paths)
    given = extend_star(spark, raw_frame(spark, LATER), paths).collect()
    after = all_rows(spark, paths)
    for name, rows in before.items():
        assert set(rows) <= set(after[name]) and len(set(after[name])) == len(after[name]), name
    assert {len(after[n]) - len(before[n]) for n in ("dim_company", "fact_job_postings")} == {2}
    assert len(after["dim_location"]) - len(before["dim_location"]) == 1
    assert len(after["bridge_job_skills"]) - len(before["bridge_job_skills"]) == 4
    assert len(after["dim_date"]) == 25  # 10 January to 3 February
    for dimension in ("company", "location", "skill"):
        rows = [r for r in given if r.dimension == dimension]
        stored = {(r[f"{dimension}_id"], r[f"{dimension}_key"]) for r in read_table(spark, paths[f"dim_{dimension}"]).collect()}
        assert {(r.member_id, r.member_key) for r in rows} == stored
        assert len({r.member_key for r in rows}) == len(rows)
        assert all(r.key_before in (None, r.member_key) for r in rows)
        assert sum(r.key_before is not None for r in rows) == len(before[f"dim_{dimension}"])
    members = {r[f"{d}_key"] for d in ("company",) for r in read_table(spark, paths[f"dim_{d}"]).collect()}
    assert {r.company_key for r in read_table(spark, paths["fact_job_postings"]).collect()} - {None} <= members

    again = extend_star(spark, raw_frame(spark, LATER), paths).collect()
    assert all_rows(spark, paths) == after
    assert {(r.member_id, r.key_before) for r in again} == {(r.member_id, r.member_key) for r in given}


@pytest.fixture
def deliveries(spark):
    at = lambda day: dt.datetime(2023, 3, day, tzinfo=dt.timezone.utc)
    first = raw_frame(spark, [r | {"loaded_at": at(1), "src_row": 10 + i} for i, r in enumerate(EARLIER)])
    # The row with the smaller number arrives later, so it doesn't replace the stored posting.
    return first, raw_frame(spark, [r | {"loaded_at": at(2), "src_row": i} for i, r in enumerate(LATER)])


def test_only_months_that_gain_postings_are_rewritten(spark, deliveries):
    first, second = deliveries
    folder = run_dir(spark, "test-months")
    march = raw_frame(spark, [{"job_title": "Nurse", "job_posted_date": "2023-03-05 10:00:00", "src_row": 99}])
    store_months(arrived_postings(first.unionByName(march)), folder)
    before = current_folders(spark, f"{folder}/jobs")
    rows = refresh_months(spark, second, folder).collect()
    assert {tuple(r) for r in rows} == {(None, 1, 0, False), (202301, 2, 1, True), (202302, 0, 1, True), (202303, 1, 0, False)}
    after = current_folders(spark, f"{folder}/jobs")
    assert {m for m, f in after.items() if before.get(m) != f} == {202301, 202302}

    whole = arrived_postings(first.unionByName(march).unionByName(second))
    for name, wanted in (("jobs", M.jobs(whole, M.STRICT)), ("job_skills", M.job_skills(whole, M.STRICT))):
        stored = read_months(spark, f"{folder}/{name}").select(wanted.columns)
        assert sorted(map(tuple, stored.collect()), key=str) == sorted(map(tuple, wanted.collect()), key=str)

    again = refresh_months(spark, second, folder).collect()
    assert not any(r.rewritten or r.new_postings for r in again)
    assert current_folders(spark, f"{folder}/jobs") == after


def test_a_broken_refresh_leaves_no_repeated_pairs(spark, deliveries, monkeypatch):
    from normspark.plans import monthly

    first, second = deliveries
    folder = run_dir(spark, "test-broken")
    store_months(arrived_postings(first), folder)

    def fail_on_jobs(df, path):
        if path.endswith("jobs"):
            raise OSError("disk gone")
        write(df, path)

    write = monthly.write_months
    monkeypatch.setattr(monthly, "write_months", fail_on_jobs)
    with pytest.raises(OSError):
        refresh_months(spark, second, folder)
    monkeypatch.setattr(monthly, "write_months", write)
    refresh_months(spark, second, folder)
    ids = [r.id for r in read_months(spark, f"{folder}/job_skills").collect()]
    assert len(ids) == len(set(ids)) == 6
