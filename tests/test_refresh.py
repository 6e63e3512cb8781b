from tidemark.plans.refresh import daily_refresh
from tidemark.sources.tables import MarketTables


def test_a_second_refresh_of_the_same_folder_gives_the_same_report(spark, data_dir, scratch):
    tables = MarketTables(spark, f"{data_dir}/sf0.001")
    first, second = (sorted(daily_refresh(tables, f"{scratch}/run").collect(), key=repr) for _ in range(2))
    assert first == second and first
