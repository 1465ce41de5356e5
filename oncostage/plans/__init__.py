"""End-to-end jobs: each public function of :mod:`oncostage.plans.queries` takes a Spark
session and the folder holding the input tables, and returns the result DataFrame."""
