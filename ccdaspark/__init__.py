"""ccdaspark: clinical C-CDA documents to patient tables and hypertension guideline advice, on Spark.

The package turns a landing table of HL7 C-CDA XML documents into patient tables (demographics,
encounters, problems, vital signs, results, medications), derives per-patient features, evaluates
31 hypertension-guideline rules over the whole population and builds one summary card per patient.
All work is expressed with DataFrame operations so that Spark plans, partitions and shuffles it.

The output is meant for data analysis; it is not validated medical advice.
"""

__all__ = ["corpus", "queries"]
