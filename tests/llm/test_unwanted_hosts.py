from pyspark.sql import functions as F

from reviewflow.llm.jobs import unwanted_host


def test_unwanted_hosts_of_every_kind_are_listed(spark):
    # Made-up hosts.
    unwanted = ["adserver.one.example", "porn-hour.example", "my-poker.example", "viagra.example", "phishing-kit.example", "casino-x.example"]
    wanted = ["news.example", "alphabet.example", "scampi-bar.example", "adulthood.example"]
    hosts = spark.createDataFrame([(host,) for host in unwanted + wanted], "host string")
    assert {row.host for row in hosts.where(unwanted_host(F.col("host"))).collect()} == set(unwanted)
