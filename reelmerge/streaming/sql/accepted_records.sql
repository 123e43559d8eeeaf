-- uses: delivered_audience
SELECT * FROM delivered_audience WHERE year >= 1888
