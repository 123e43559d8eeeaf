-- uses: unified_films
SELECT * FROM unified_films WHERE year BETWEEN 2015 AND 2024
