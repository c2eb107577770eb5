"""Single-machine reference implementations for validating the distributed algorithms."""

from itertools import combinations

import numpy as np


def split_csv_fields(line, separator):
    """Parse a CSV line character by character. Return None if its quoting is malformed."""
    fields, state = [""], "start"
    for char in line:
        if char == separator and state != "quoted":
            fields.append("")
            state = "start"
        elif char == '"' and state != "plain":
            fields[-1] += '"' if state == "closed" else ""
            state = "closed" if state == "quoted" else "quoted"
        elif state == "closed":
            return None
        else:
            fields[-1] += char
            state = "plain" if state == "start" else state
    return None if state == "quoted" else fields


def z_scores(values):
    return (values - np.nanmean(values, axis=0)) / np.nanstd(values, axis=0, ddof=1)


def squared_distances(points, centers):
    return ((points[:, None, :] - centers[None, :, :]) ** 2).sum(axis=2)


def fit_least_squares(features, labels):
    """Fit ordinary least squares and return the intercept followed by the coefficients."""
    return np.linalg.lstsq(np.column_stack([np.ones(len(features)), features]), labels)[
        0
    ]


def r2(labels, predictions):
    return (
        1 - ((labels - predictions) ** 2).sum() / ((labels - labels.mean()) ** 2).sum()
    )


def principal_axes(points, k=3):
    """Return the top ``k`` axes (largest loading positive) and their explained variance ratios."""
    _, singular_values, axes = np.linalg.svd(
        points - points.mean(axis=0), full_matrices=False
    )
    signs = [np.sign(axis[np.abs(axis).argmax()]) for axis in axes[:k]]
    return (
        axes[:k] * np.array(signs)[:, None],
        singular_values[:k] ** 2 / (singular_values**2).sum(),
    )


def lloyd_kmeans(points, centers, max_iterations=20, tolerance=1e-4):
    for iteration in range(1, max_iterations + 1):
        assignments = squared_distances(points, centers).argmin(axis=1)
        clusters = [
            points[assignments == cluster_id] for cluster_id in range(len(centers))
        ]
        new_centers = np.array(
            [m.mean(axis=0) if len(m) else c for m, c in zip(clusters, centers)]
        )
        shift, centers = (
            np.linalg.norm(new_centers - centers, axis=1).max(),
            new_centers,
        )
        if shift <= tolerance:
            break
    return centers, [len(m) for m in clusters], iteration


def bayes_predictions(train_features, train_labels, features):
    scores = []
    for label in (0, 1):
        rows = np.abs(train_features[train_labels == label])
        weights = np.log((rows.sum(axis=0) + 1) / (rows.sum() + rows.shape[1]))
        scores.append(np.log(len(rows) + 1) + np.abs(features) @ weights)
    return (scores[1] > scores[0]).astype(int)


def exact_tree_importances(features, labels, depth):
    """Return Gini feature importances from a two-class tree that evaluates every threshold."""
    importances = np.zeros(features.shape[1])

    def impurity(n, n_pos):
        return 2 * n_pos * (n - n_pos) / n

    def split_node(x, y, remaining_depth):
        if remaining_depth == 0 or y.min() == y.max():
            return
        order = x.argsort(axis=0)
        values = np.take_along_axis(x, order, axis=0)
        n_pos_left = y[order].cumsum(axis=0)[:-1]
        n_left = np.arange(1, len(y))[:, None]
        gains = impurity(len(y), y.sum()) - impurity(n_left, n_pos_left)
        gains = (gains - impurity(len(y) - n_left, y.sum() - n_pos_left)) * (
            values[:-1] < values[1:]
        )
        row, column = np.unravel_index(gains.argmax(), gains.shape)
        if gains[row, column] > 1e-12:
            importances[column] += gains[row, column]
            left_mask = x[:, column] <= values[row, column]
            split_node(x[left_mask], y[left_mask], remaining_depth - 1)
            split_node(x[~left_mask], y[~left_mask], remaining_depth - 1)

    split_node(features, labels, depth)
    return importances / importances.sum()


def compute_node_masks(nodes, pdf):
    """Map each tree node ID to a mask of the pandas DataFrame rows that reach that node."""
    masks = {1: np.ones(len(pdf), dtype=bool)}
    for node in nodes.sort_values("node_id").itertuples():
        if node.feature is not None:
            left_mask = pdf[node.feature].to_numpy() <= node.threshold
            masks[2 * node.node_id] = masks[node.node_id] & left_mask
            masks[2 * node.node_id + 1] = masks[node.node_id] & ~left_mask
    assert set(masks) == set(nodes["node_id"])
    return masks


def leaves_are_disjoint_boxes(points, leaf_ids):
    leaf_points = [points[leaf_ids == leaf] for leaf in np.unique(leaf_ids)]
    boxes = [(rows.min(axis=0), rows.max(axis=0)) for rows in leaf_points]
    return all(((a[1] < b[0]) | (b[1] < a[0])).any() for a, b in combinations(boxes, 2))


def solve_ridge_factors(fixed_factors, ratings, reg_param=0.1):
    ridge = reg_param * len(ratings) * np.eye(fixed_factors.shape[1])
    return np.linalg.solve(
        fixed_factors.T @ fixed_factors + ridge, fixed_factors.T @ ratings
    )


def alternating_least_squares(ratings_pdf, initial_item_factors, iterations):
    """Fit ALS on a pandas DataFrame of ratings and return user and item factors keyed by ID."""

    def solve_factors(key, fixed_key, fixed_factors):
        return {
            entity_id: solve_ridge_factors(
                np.stack(rows[fixed_key].map(fixed_factors)), rows["rating"]
            )
            for entity_id, rows in ratings_pdf.groupby(key)
        }

    item_factors = initial_item_factors
    for _ in range(iterations):
        user_factors = solve_factors("user_id", "item_id", item_factors)
        item_factors = solve_factors("item_id", "user_id", user_factors)
    return user_factors, item_factors


def recommend_top_items(user_factors, item_factors, rated_pairs, top_k):
    """Return each user's ``top_k`` unrated items as (user, rank, item, score) rows."""
    item_ids = list(item_factors)
    item_matrix = np.array(list(item_factors.values()))
    rows = []
    for user, vector in user_factors.items():
        scores = zip((item_matrix * vector).sum(axis=1), item_ids)
        candidates = sorted(
            (-s, item) for s, item in scores if (user, item) not in rated_pairs
        )
        rows += [
            (user, rank, item, -s)
            for rank, (s, item) in enumerate(candidates[:top_k], 1)
        ]
    return rows
