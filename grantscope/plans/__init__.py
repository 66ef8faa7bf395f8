"""Query plans over the research staffing and funding tables.

Each public function accepts either a `Tables` bundle or a `SparkSession`
and a dataset root, and returns a lazy DataFrame.
"""
