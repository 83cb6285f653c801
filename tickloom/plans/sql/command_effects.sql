-- uses: subscriptions
SELECT *, sum(CASE effect WHEN 'added' THEN 1 WHEN 'removed' THEN -1 ELSE 0 END)
              OVER (ORDER BY seq)::BIGINT AS watchlist_size
FROM (SELECT seq, symbol, op,
             CASE WHEN seq NOT IN (SELECT seq FROM commands) THEN 'rejected'
                  WHEN seq IN (SELECT open_seq FROM subscriptions) THEN 'added'
                  WHEN seq IN (SELECT close_seq FROM subscriptions) THEN 'removed'
                  ELSE 'ignored' END AS effect
      FROM watch_commands)
