"""varzea: territorial public-health monitoring on Spark.

Cleans facility registries, hospital admissions and outpatient production,
rolls them up into a facility-by-month monitoring table with river-season,
diagnosis and bed-pressure indicators, flags peaks, drops and outliers, and
turns the table into seasonal reports and language-model prompt records whose
replies are recovered into structured assessments.
"""

__version__ = "0.1.0"
