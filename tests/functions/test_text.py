import time

from hypothesis import given
from hypothesis import strategies as st

from mergewright.functions.portuguese import stem
from mergewright.functions.text import (
    name_key,
    split_list,
    strip_tags,
    word_trigrams,
    words,
)
from tests.support import evaluate


def test_split_list_trims_only_spaces_and_drops_empty_items(spark):
    assert evaluate(spark, split_list, [None, "", " , ,", " a b ,,\tc, a b"]) == [
        None,
        [],
        [],
        ["a b", "\tc", "a b"],
    ]


def test_strip_tags_replaces_tags_with_spaces_and_preserves_other_text(spark):
    assert evaluate(spark, strip_tags, ["<p\nid=1>a&amp;b</p> 1 < 2"]) == [
        " a&amp;b  1 < 2"
    ]


def test_megabyte_of_unclosed_tags_or_spaces_is_processed_within_time_limit(spark):
    start_time = time.monotonic()
    brackets = "< " * 500_000
    spaces = " " * 1_000_000
    assert evaluate(
        spark, strip_tags, [brackets, f"<b>{brackets}", f"a{brackets}>"]
    ) == [
        brackets,
        f" {brackets}",
        "a ",
    ]
    assert evaluate(spark, split_list, [f"a{spaces}b{spaces},{spaces},c"]) == [
        [f"a{spaces}b", "c"]
    ]
    assert time.monotonic() - start_time < 60


def test_words_preserves_composed_and_decomposed_accents(spark):
    assert evaluate(spark, words, ["DÍVIDA_dívida, 2º"]) == [
        ["dívida", "dívida", "2º"]
    ]


def test_name_key_ignores_case_accents_word_order_and_punctuation(spark):
    # The name is fictitious.
    spellings = ["João da Conceição", "CONCEIÇÃO, Joao-da", "da joão joão conceicao"]
    assert evaluate(spark, name_key, [*spellings, "--", None]) == [
        "conceicao da joao"
    ] * 3 + ["", None]


@given(
    names=st.lists(
        st.lists(
            st.text("ab\U0001d400", min_size=1, max_size=5), min_size=1, max_size=4
        ),
        min_size=20,
    )
)
def test_word_trigrams_returns_trigrams_of_each_padded_word(spark, names):
    expected = [
        sorted(
            {
                f"  {word} "[start : start + 3]
                for word in name
                for start in range(len(word) + 1)
            }
        )
        for name in names
    ]
    assert (
        list(map(sorted, evaluate(spark, word_trigrams, map(" ".join, names))))
        == expected
    )


def test_stem_groups_inflected_forms_and_separates_unrelated_words(spark):
    word_families = [
        "dívida dívidas divida dívidas",
        "reestruturação reestruturações reestruturou reestruturar reestruturando reestruturadas",
        "diretor diretora diretores diretoras",
        "financeiro financeiras financeiramente",
        "gestão gestões",
        "canal canais",
        "aplicar apliquei aplica aplicação",
        "comunicar comuniquei comunica",
        "entregar entreguei entrega entregue",
        "identificar identifica identifiquei",
        "incentivar incentiva incentivos",
        "europeu europeia europeus",
        "alemão alemã alemães alemãs",
        "viagem viagens",
        "planejamento planejou planejaram",
        "marca marcas",
        "mar mares",
        "perfil perfis",
        "contábil contábeis",
        "ágil ágeis",
        "civil civis",
        "mês meses",
        "país países",
        "inglês ingleses inglesa",
        "criar criou criaram criação",
        "atuar atuou atuando atuação",
        "gerir geriu gerar gerou",
        "vender vendia venderá venderão vendêssemos",
        "conduzir conduzia conduziria",
        "nível níveis",
        "papel papéis",
        "fácil fáceis facilmente",
        "anual anuais",
        "azul azuis",
        "homem homens",
        "francês franceses francesas",
        "negociar negociou negociava negociações negocia",
        "executivo executiva executivos",
        "implantar implantei implantamos implantará implantação",
        "reduzir reduziu reduzimos reduzindo reduzidos",
        "cliente clientes",
        "controle controles controlava",
        "responsável responsáveis",
        "líder líderes liderar lidera lideram liderança",
        "usar usou usava usando",
        "abrir abriu abria",
        "definir definirá definição",
    ]
    forms = " ".join(word_families).split()
    stem_by_form = dict(zip(forms, evaluate(spark, stem, forms), strict=True))
    stems = [
        {stem_by_form[form] for form in family.split()} for family in word_families
    ]
    assert [family_stems for family_stems in stems if len(family_stems) > 1] == []
    assert len(set.union(*stems)) == len(word_families)
