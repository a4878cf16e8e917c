-- uses: mailing_places
SELECT * EXCLUDE (built) FROM mailing_places WHERE built = 'daily'
