"""Evaluation of churn scores against observed outcomes.

The transformations take labelled scores (a DataFrame with ``customer_id``, ``score`` and ``is_churned``) and the
columns to group by. The jobs here apply them to scores from external models; the training jobs apply them to their
own scores.
"""
