"""Jobs whose result DuckDB can state exactly, compared with its SQL."""

import duckdb
import pytest

from credsift.plans import config


@pytest.mark.parametrize("job,sql,key", [
    (config.mask_config_values, config.MASKED_VALUES_SQL, "entry_id"),
    (config.entropy_scores, config.VALUE_ENTROPY_SQL, "entry_id"),
])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_against_duckdb(spark, data_dir, job, sql, key, scale):
    base = f"{data_dir}/{scale}"
    con = duckdb.connect()
    con.execute(f"CREATE VIEW config_entries AS SELECT * FROM '{base}/config_entries.parquet'")
    want = sorted(con.execute(sql).fetchall())
    got = sorted(tuple(r) for r in job(spark, base).collect())
    assert len(got) == len(want)
    for g, w in zip(got, want):
        assert g[:-1] == w[:-1]
        assert g[-1] == (pytest.approx(w[-1], abs=1e-9) if isinstance(w[-1], float) else w[-1])
