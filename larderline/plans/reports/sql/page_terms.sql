-- Every page with the list of its terms. Reads the extracted pages, as the view grocery_documents.
SELECT filename, page_number,
       list_transform(regexp_extract_all(page_text, '[\p{L}\p{Nd}]+'), lambda word: lower(word)) AS terms
FROM grocery_documents
