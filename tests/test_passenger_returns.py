from strata.plans.passenger_analytics import airline_route_mix, airport_monthly_gaps


def store(spark, folder, rows):
    columns = "airport string, airline string, year int, month int, dom_pax_total bigint, int_pax_total bigint, pax_total bigint"
    spark.createDataFrame(rows, columns).write.parquet(f"{folder}/airport_passengers.parquet")
    return str(folder)


def test_gaps_cross_the_end_of_a_year(spark, tmp_path):
    source = store(spark, tmp_path, [("Ayr", "x", year, month, 1, 1, 2) for year, month in ((2001, 11), (2002, 2), (2004, 1))])
    found = {r.year: r.missing_months for r in airport_monthly_gaps(spark, source).collect()}
    assert found == {2001: [12], 2002: [1, *range(3, 13)], 2003: [*range(1, 13)]}


def test_route_mix_counts_complete_rows(spark, tmp_path):
    source = store(spark, tmp_path, [("a", "x", 2001, 1, 6, None, 8), ("b", "x", 2001, 2, 2, 4, 8), ("b", "x", 2001, 3, None, 9, 9),
                                     ("b", "y", 2001, 3, 5, 5, None)])
    found = {r.airline: tuple(r)[2:] for r in airline_route_mix(spark, source).collect()}
    assert found == {"x": (8, 4, 16, 0.5, 0.25), "y": (0, 0, 0, None, None)}
