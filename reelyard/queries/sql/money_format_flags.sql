-- uses: amounts
SELECT row_id, attribute, narrow_words, narrow_groups, wide_words, wide_groups FROM amounts WHERE version = 'written'
