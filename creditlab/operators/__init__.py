"""DataFrame-in, DataFrame-out operators.

- `records`: repeated deliveries, versions, corrections and the current application.
- `ordered`: distributed running totals and exact quantiles.
- `prepare`: labels, derived columns, fill values and the reproducible split.
- `profile`: table profile, missing values, summaries, frequencies and column checks.
- `quality`: canonical spellings and quarantine rules.
- `explore`: class balance, income box plots and approval rates.
- `features`: category indexes, one-hot blocks, assembly and scaling.
- `models`: the five classifiers, scoring, importances and coefficients.
- `evaluate`: confusion, metrics, ROC, AUC, leaderboard and coverage.
- `shapley`: exact explanations of tree models.
- `bands`: attribute bands and the scorecard.
- `scores`: AUC differences, calibrated probabilities and cut-offs.
- `review`: consistency of branches and rejection patterns.
"""
