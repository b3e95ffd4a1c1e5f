SELECT id, name,
       [term FOR term IN ['Fintech', 'Serviços Financeiros']
        IF list_bool_or([contains(lower(item), lower(term)) FOR item IN string_split(industries_experience, ',')])
       ] AS matched_terms
FROM ${available_executives}
WHERE len(matched_terms) > 0
