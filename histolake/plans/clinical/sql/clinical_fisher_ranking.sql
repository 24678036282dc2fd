-- uses: fisher_ranking
SELECT * FROM fisher_ranking
