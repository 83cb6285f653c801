-- uses: watched
SELECT symbol FROM watched EXCEPT SELECT symbol FROM provider_replies WHERE http_status = 404
