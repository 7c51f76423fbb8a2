"""The jobs, one package per subject.

In each package, ``queries`` runs the jobs over a folder of Parquet tables, and ``sql`` states the
same results in plain DuckDB SQL, which the tests compare them with.
"""

from datetime import date

# The day on which the queries take the inventories to have been listed, unless given another.
RUN_DAY = date(2024, 3, 10)
