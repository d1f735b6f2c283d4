"""A small example that can be verified by hand: 5 dimensions, giving rank 1 and a sketch size of 2.

The second-moment matrix of the training rows is diag(3, 2, 1, 0, 0). The basis is the first coordinate axis,
which the sketch retains with weight 1.
"""

TRAINING_VECTORS = [
    [2, 0, 0, 0, 0],
    [5, 0, 0, 0, 0],
    [-1, 0, 0, 0, 0],
    [0, 3, 0, 0, 0],
    [0, -7, 0, 0, 0],
    [0, 0, 4, 0, 0],
]
MONITORED_VECTORS = [
    [10, 0, 0, 0, 0],
    [4, 3, 0, 0, 0],
    [3, 0, 4, 0, 0],
    [0, 0, 0, 0, 2],
    [0, 0, 0, 0, 0],
    [-24, 7, 0, 0, 0],
]
EXPECTED_SCORES = [0.0, 0.6, 0.8, 1.0, 0.0, 0.28]

# Unit vector along the first axis, and its score after updating the model with the monitored rows scoring below 0.333.
PROBE_VECTOR = [1, 0, 0, 0, 0]
PROBE_SCORE_AFTER_FEEDBACK = 0.093302


def create_features_df(spark, vectors):
    """Create an ``(id, features)`` DataFrame with sequential IDs starting at 1."""
    rows = [
        (row_id, [float(value) for value in vector])
        for row_id, vector in enumerate(vectors, start=1)
    ]
    return spark.createDataFrame(rows, "id long, features array<double>").coalesce(2)
