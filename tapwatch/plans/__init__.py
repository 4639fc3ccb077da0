"""Batch jobs and reports that connect sources, operators and outputs.

Most take a SparkSession and a data folder (see ``tapwatch.sources.archive``). Jobs that write also take
``out``, an output folder that defaults to a temporary location scoped to the session.
"""
