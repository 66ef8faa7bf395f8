"""grantscope: research staffing and funding analytics on Spark.

Analytical queries over projects, funders, researchers, scholarships,
contracts, publications, reports and funding; whole-table integrity checks;
batch workflows; stored results; layout, access and snapshot jobs; and a
streaming rule check. Everything is expressed with the DataFrame API.
"""

__version__ = "0.1.0"
