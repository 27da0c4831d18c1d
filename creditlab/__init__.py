"""creditlab: a Spark-native engine for binary classification of tabular records.

Loan applications are the worked example. Every operator takes and returns Spark
DataFrames: landed records are reduced to current applications, validated, filled,
encoded and split; Spark ML classifiers are trained and scored; evaluation and
exploratory reports come back as tables rather than charts.

Operators never create a session or change its settings; the caller owns both.
"""

__version__ = "0.1.0"
