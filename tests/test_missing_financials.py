"""Jobs that read person names or check terms also run without the financials table."""

import os
import shutil

from capwise.plans import contracts, linking


def test_jobs_run_without_financials(spark, data_dir, scratch):
    for name in ("player_weeks", "feed_documents"):
        shutil.copy(os.path.join(data_dir, "sf0.001", f"{name}.parquet"), scratch)
    assert linking.normalize_name_job(spark, scratch).count() > 0
    assert contracts.unmatched_financials_job(spark, scratch).count() == 0
    assert contracts.contract_terms_validation_job(spark, scratch).count() == 0
