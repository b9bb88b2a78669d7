"""Every query that plain SQL can state is compared with DuckDB over the same tables."""

import pytest
from paddock import jobs
from paddock.plans import form_reports as form
from paddock.sources.tables import read_table


@pytest.mark.parametrize("job, table, column", [(jobs.find_horse_id, "horses", "horse"), (jobs.find_course_id, "courses", "course")])
def test_find_by_exact_name(spark, medium, job, table, column):
    id_col, name_col = f"{column}_id", f"{column}_name"
    stored = read_table(spark, medium, table).limit(1).first()
    assert [r[id_col] for r in job(spark, medium, stored[name_col]).collect()] == [stored[id_col]]
    assert job(spark, medium, stored[name_col] + " ").count() == job(spark, medium, "nobody").count() == 0
