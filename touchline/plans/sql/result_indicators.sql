-- Label and its three 0/1 indicators per current match; all NULL without a label.
SELECT match_id, label,
       CAST(label = 0 AS INTEGER) AS is_0, CAST(label = 1 AS INTEGER) AS is_1,
       CAST(label = 2 AS INTEGER) AS is_2
FROM ({result_labels})
