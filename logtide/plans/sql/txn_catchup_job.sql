WITH polls AS (SELECT DISTINCT poll_no AS p FROM txn_later UNION SELECT min(poll_no) - 1 FROM txn_later),
tops AS (
  SELECT p, max(id) AS top
  FROM polls JOIN (SELECT TXN_ID AS id, NULL AS n FROM txn_rows UNION ALL SELECT TXN_ID, poll_no FROM txn_later) ON n IS NULL OR n <= p
  GROUP BY p),
missed AS (
  SELECT l.TXN_ID, count(*) FILTER (top > l.TXN_ID) AS above
  FROM txn_later l JOIN tops ON p < l.poll_no GROUP BY l.TXN_ID),
known AS (SELECT TXN_ID, true AS known FROM txn_rows)
SELECT TXN_ID, poll_no, SMBL AS symbol, SHRS AS shares,
       CASE WHEN known THEN 'known' WHEN above = 0 THEN 'new' ELSE 'late' END AS status,
       CASE WHEN known THEN 0 ELSE above END AS polls_missed
FROM txn_later JOIN missed USING (TXN_ID) LEFT JOIN known USING (TXN_ID)
