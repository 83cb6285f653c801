-- uses: merged_feeds
SELECT * FROM merged_feeds
