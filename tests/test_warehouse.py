import os

import pyspark.sql.functions as F
from capwise.sources.financials import read_financials_csv

# People, teams, pages and money in these tests are made up for the test.


def test_financials_csv_binds_by_name(spark, scratch):
    path = os.path.join(scratch, "money.csv")
    with open(path, "w") as fh:
        fh.write("aav_m,player_name,new_team,contract_years,total_value_m,position\n")
        fh.write("2.5, Ann Lee ,T1,2,5.0,QB\n")
    (r,) = read_financials_csv(spark, path).collect()
    assert (r.join_key, r.contract_years, r.total_value_m, r.aav_m) == ("ann lee", 2, 5.0, 2.5)
