-- uses: build_movies
SELECT * FROM build_movies UNION ALL SELECT * FROM build_movies
